"""Vectors and recommendations judged on small rows against brute force (all values are made up)."""

import random

import pytest
from cartwise.plans import vector_quality as V
from tests.fixtures import make_shop, rows


def test_one_product_has_no_neighbours(spark):
    shop = make_shop(spark, product_vectors=[("10", [1.0] * 32), ("<EOO>", [1.0] * 32), ("20", [0.0] * 32)])
    assert rows(V.product_vector_quality(shop)) == [(1, 1, None, None, None, None)]
