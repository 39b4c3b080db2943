"""Product pairs, repurchase intervals, department rates, thresholds and trained vectors on small made-up rows."""

import math
import random

import pytest

from cartwise.plans import affinity, evaluation, reports
from tests.fixtures import PRODUCTS, make_shop, rows


@pytest.fixture(scope="module")
def shop(spark):
    return make_shop(spark)


def test_pairs_appear_in_both_directions(shop):
    got = rows(affinity.products_bought_together(shop.prior_lines, min_baskets=2))
    # 10 is in 5 of 9 baskets, 20 in 4, and both in 3.
    assert [r[:3] for r in got] == [(10, 20, 3), (20, 10, 3)]
    assert got[0][3:] == pytest.approx((3 / 9, 3 / 5, 3 * 9 / 20))
    assert got[1][3:] == pytest.approx((3 / 9, 3 / 4, 3 * 9 / 20))


def test_intervals(shop):
    got = {r[1:3]: (r[0], *r[3:]) for r in rows(affinity.repurchase_intervals(shop))}
    assert got[1, 10] == pytest.approx((104, 3, 10.5, 7.0, 7.0 / 10.5))
    assert got[1, 30] == (104, 1, None, 21.0, None)
    assert len(got) == 9


def test_departments_with_unknown_and_repeated_products(spark):
    catalog = [p for p in PRODUCTS if p[0] != 50] + [(10, "Pear again", 1, 1)]
    got = reports.department_reorder_rates(make_shop(spark, products=catalog)).collect()
    for level in ("aisle", "department"):
        assert sum(r.n_lines for r in got if r.level == level) == 15
    by_key = {(r.level, r.department_id, r.aisle_id): r for r in got}
    fresh, unknown = by_key["department", 1, None], by_key["department", None, None]
    assert (fresh.department, fresh.n_lines, fresh.n_baskets) == ("fresh", 11, 7)
    assert (unknown.department, unknown.n_lines, unknown.reorder_rate) == (None, 3, pytest.approx(2 / 3))
    assert fresh.basket_share == pytest.approx(7 / 9)


@pytest.mark.parametrize("seed", range(3))
def test_best_threshold_equals_trying_every_score(spark, seed):
    rnd = random.Random(seed)
    data = [(rnd.choice([0.0, 1.0, 0.21, rnd.random(), round(rnd.random(), 1)]), rnd.randint(0, 1)) for _ in range(80)]
    got = evaluation.best_threshold(spark.createDataFrame(data, "probability double, reordered int")).first()

    def f1(t):
        tp = sum(y for p, y in data if p > t)
        return 2 * tp / (sum(p > t for p, _ in data) + sum(y for _, y in data))

    best = min({0.0, *(p for p, _ in data)}, key=lambda t: (-f1(t), t))
    assert (got.threshold, got.f1, got.f1_at_default) == pytest.approx((best, f1(best), f1(0.21)))


def test_best_threshold_of_no_rows(spark):
    none = spark.createDataFrame([], "probability double, reordered int")
    assert tuple(evaluation.best_threshold(none).first()) == (0.0, None, None, None, None)
