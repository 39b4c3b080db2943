"""Baskets judged per order: hand-worked values, and laws on planted customers (made up)."""

import pytest
from cartwise.plans.evaluation import basket_f1


def test_basket_f1_by_hand(spark):
    orders = spark.createDataFrame([(1, 2), (2, 0), (3, 3), (4, 0)], "order_id long, n_true long")
    chosen = spark.createDataFrame([(1, 10, 1), (1, 9, 0), (4, 8, 0)], "order_id long, product_id long, reordered int")
    found = {r.order_id: tuple(r)[1:] for r in basket_f1(orders, chosen).collect()}
    mean, pooled = (0.5 + 1 + 0 + 0) / 4, 2 * 1 / (3 + 5)
    assert found == {1: ("9 10", 2, 2, 1, 0.5, mean, pooled), 2: ("None", 0, 0, 0, 1.0, mean, pooled),
                     3: ("None", 0, 3, 0, 0.0, mean, pooled), 4: ("8", 1, 0, 0, 0.0, mean, pooled)}
    empty = basket_f1(orders.where("n_true < 0"), chosen)
    assert empty.count() == 0
