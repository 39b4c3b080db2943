"""Cleaning rules on deliberately broken rows (all made up for the test)."""

from cartwise.sources import validation as V
from tests.fixtures import ORDERS, PRIOR, TRAIN, make_shop, rows, ts, vectors


def broken_shop(spark):
    orders = list(ORDERS) + [
        ORDERS[0],                                        # exact repeat
        (101, 1, " PRIOR ", 1, 0, 8, None, ts(0)),        # repeat after normalizing
        (901, 9, "prior", 1, 0, 8, None, ts(5)),          # conflicting versions of 901
        (901, 9, "prior", 2, 0, 8, None, ts(5)),
        (902, 9, "later", 1, 0, 8, None, ts(6)),          # unknown eval_set
        (903, 9, "prior", 0, 0, 8, None, ts(6)),          # order_number below 1
        (904, None, "prior", 1, 0, 8, None, ts(6)),       # null user
    ]
    prior = list(PRIOR) + [
        PRIOR[0],                        # exact repeat
        (101, 70, 5, 0), (101, 70, 6, 0),  # conflicting versions of (101, 70)
        (101, 80, 7, 2),                 # bad reordered
        (101, 81, 0, 0),                 # bad cart position
        (555, 10, 1, 0),                 # unknown order
        (104, 90, 1, 0),                 # a train order's id in prior lines
        (101, 99, 9, 1),                 # unknown product: kept
    ]
    train = list(TRAIN) + [TRAIN[0], (104, 60, None, 0)]
    vecs = vectors(["10", "20", "<EOO>"]) + [("30", [1.0] * 31), ("40", [1.0] * 31 + [None])]
    return make_shop(spark, orders=orders, prior=prior, train=train, product_vectors=vecs)


def test_tally(spark):
    shop = broken_shop(spark)
    got = {r.table_name: (r.rows_read, r.rows_kept, r.rows_repeated, r.rows_quarantined)
           for r in V.tally(shop).collect()}
    assert got["shop_orders"] == (20, 13, 2, 5)
    assert got["prior_lines"] == (23, 16, 1, 6)
    assert got["train_lines"] == (6, 4, 1, 1)
    assert got["product_vectors"] == (5, 3, 0, 2)
    for read, kept, rep, quar in got.values():
        assert read == kept + rep + quar


def test_rules_named(spark):
    shop = broken_shop(spark)
    rules = rows(V.quarantined(shop), "table_name", "rule")
    assert ("shop_orders", "conflicting_order_id") in rules
    assert ("shop_orders", "bad_eval_set") in rules
    assert ("shop_orders", "bad_order_number") in rules
    assert ("shop_orders", "null_column") in rules
    assert ("prior_lines", "conflicting_line") in rules
    assert ("prior_lines", "bad_reordered") in rules
    assert ("prior_lines", "bad_add_to_cart_order") in rules
    assert ("prior_lines", "unknown_order") in rules
    assert ("product_vectors", "bad_components") in rules


def test_kept_rows(spark):
    shop = broken_shop(spark)
    assert 99 in {r.product_id for r in shop.prior_lines.collect()}
    assert {r.eval_set for r in shop.orders.collect()} == {"prior", "train", "test"}
    assert 901 not in {r.order_id for r in shop.orders.collect()}
    assert shop.history.count() == 16


def test_job_writes_and_reruns(spark, scratch_dir):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = {r.table_name: r.rows_kept for r in V.load_validated_dataset(spark, folder, scratch_dir).collect()}
    again = {r.table_name: r.rows_kept for r in V.load_validated_dataset(spark, folder, scratch_dir).collect()}
    assert first == again
    written = spark.read.parquet(os.path.join(scratch_dir, "clean", "prior_lines.parquet")).count()
    assert written == first["prior_lines"]
