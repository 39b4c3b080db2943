"""Feature values worked out by hand for the four-customer fixture."""

import pytest
from pyspark.sql import functions as F

from cartwise.plans import evaluation as E
from cartwise.plans import features as Fe
from cartwise.plans import reports as R
from tests.fixtures import make_shop, rows


@pytest.fixture(scope="module")
def shop(spark):
    return make_shop(spark)


def approx_rows(actual, expected, places=4):
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(y, float):
                assert x == pytest.approx(y, abs=10 ** -places), (a, e)
            else:
                assert x == y, (a, e)


def test_product_features(shop):
    got = rows(Fe.product_features(Fe.order_history(shop)))
    approx_rows(got, [(10, 5, 1 / 3, 5 / 3, 0.4), (20, 4, 0.5, 2.0, 0.5), (30, 2, 0.0, 1.0, 0.0),
                      (40, 1, 0.0, 1.0, 0.0), (50, 3, 1.0, 3.0, 2 / 3)])


def test_user_features(shop):
    got = rows(Fe.user_features(shop.orders, Fe.order_history(shop)),
               "user_id", "user_orders", "user_period", "user_mean_days_since_prior",
               "user_total_products", "user_reorder_ratio", "user_distinct_products",
               "user_average_basket", "order_id", "eval_set", "time_since_last_order")
    approx_rows(got, [
        (1, 3, 21.0, 10.5, 7, 0.8, 3, 7 / 3, 104, "train", 7.0),
        (2, 3, 30.0, 15.0, 5, 0.5, 3, 5 / 3, 204, "test", 5.0),
        (3, 1, 0.0, None, 1, None, 1, 1.0, 302, "test", 30.0),
        (4, 2, 10.0, 10.0, 2, 0.0, 2, 1.0, 403, "train", 3.0)])


def test_candidates(shop):
    cand = Fe.candidate_features(shop)
    got = rows(cand, "user_id", "product_id", "up_orders", "up_first_order", "up_last_order",
               "up_average_cart_position", "up_order_rate", "up_orders_since_last_order",
               "up_order_rate_since_first_order", "reordered")
    approx_rows(got, [
        (1, 10, 3, 1, 3, 5 / 3, 1.0, 0, 1.0, 1), (1, 20, 3, 1, 3, 5 / 3, 1.0, 0, 1.0, 1),
        (1, 30, 1, 2, 2, 2.0, 1 / 3, 1, 0.5, 0), (2, 10, 1, 2, 2, 2.0, 1 / 3, 1, 0.5, None),
        (2, 40, 1, 3, 3, 1.0, 1 / 3, 0, 1.0, None), (2, 50, 3, 1, 3, 4 / 3, 1.0, 0, 1.0, None),
        (3, 10, 1, 1, 1, 1.0, 1.0, 0, 1.0, None), (4, 20, 1, 1, 1, 1.0, 0.5, 1, 0.5, 0),
        (4, 30, 1, 2, 2, 1.0, 0.5, 0, 1.0, 0)])
    assert cand.columns == Fe.CANDIDATE_COLUMNS
    assert len(Fe.MODEL_FEATURES) == 51
    vec = cand.where("product_id = 10").select("vec_1").distinct().collect()
    assert len(vec) == 1 and vec[0][0] is not None


def test_reorder_count_target(shop):
    got = rows(Fe.reorder_count_target(shop), "user_id", "reorder_cnt")
    assert got == [(1, 2), (4, 0)]


def test_bestsellers_keeps_ties(shop):
    got = rows(R.bestsellers(shop.train_lines, shop.products, n=1), "product_id", "rank")
    assert got == [(10, 1), (20, 1), (40, 1), (50, 1)]


def test_keyword_share_case_sensitive(shop):
    got = rows(R.keyword_share(shop.prior_lines, shop.products, "Organic"),
               "matches", "n_lines")
    assert got == [(False, 11), (True, 4)]


def test_habitual_customers(shop):
    stats = R.order_reorder_stats(shop.orders, shop.prior_lines)
    got = rows(R.habitual_customers(stats), "user_id", "n_equal")
    assert got == [(1, 1)]


def test_confusion_and_f1(shop):
    train = Fe.candidate_features(shop).where(F.col("eval_set") == "train")
    c = E.confusion_matrix(train, threshold=0.4).collect()[0]
    assert (c.tp, c.fp, c.fn, c.tn) == (2, 2, 0, 1)
    assert E.f1_score(train, threshold=0.4).collect()[0].f1 == pytest.approx(2 / 3)
    c = E.confusion_matrix(train, threshold=0.5).collect()[0]
    assert (c.tp, c.fp, c.fn, c.tn) == (2, 0, 0, 3)
    assert E.f1_score(train, threshold=0.5).collect()[0].f1 == pytest.approx(1.0)


def test_baskets_by_count(spark, shop):
    cand = Fe.candidate_features(shop).where(F.col("eval_set") == "test")
    counts = spark.createDataFrame([(2, 2), (3, 0)], "user_id long, k long")
    chosen = E.select_by_count(cand, counts)
    got = rows(E.baskets(shop.orders_of("test"), chosen))
    assert got == [(204, "50 10"), (302, "None")]
