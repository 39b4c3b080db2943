"""Streaming and upsert jobs equal their batch results, also after restarts."""

import os

import pytest
from pyspark.sql import functions as F

from cartwise.plans import features as Fe
from cartwise.sources import schemas as S
from cartwise.sources.tables import open_shop
from cartwise.streaming import hourly_orders as H
from cartwise.streaming import lines_dedup as L
from cartwise.streaming import upsert as U
from tests.fixtures import ORDERS, PRIOR, make_shop, ts
from tests.oracle import data_dir


def split_copy(spark, src, dst, parts=3):
    """A copy of a folder whose prior_lines arrive as several files."""
    for name in S.TABLES:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if name == "prior_lines":
            df.repartition(parts).write.mode("overwrite").parquet(f"{dst}/{name}.parquet")
        else:
            df.write.mode("overwrite").parquet(f"{dst}/{name}.parquet")


def as_set(df):
    return {tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect()}


def test_hourly_counts_follow_late_rows_across_batches(spark, scratch_dir):
    """Late, repeated and conflicting deliveries, each in a later file, next to a count of all rows at once."""
    shop = make_shop(spark)
    for name, table in shop.raw.items():
        if name != "shop_orders":
            table.coalesce(1).write.parquet(f"{scratch_dir}/in/{name}.parquet")
    late = [(501, 5, "prior", 1, 0, 8, None, ts(0, 8)), (502, 1, " PRIOR", 9, 0, 10, 1.0, ts(0, 10)), ORDERS[0]]
    conflict = [(102, 1, "prior", 2, 0, 9, 8.0, ts(7)), (503, 5, "other", 1, 0, 8, None, ts(0, 8))]
    path = f"{scratch_dir}/in/shop_orders.parquet"
    for batch in [ORDERS, late, conflict]:
        spark.createDataFrame(batch, S.ORDERS).coalesce(1).write.mode("append").parquet(path)
        found = H.hourly_orders_stream(spark, f"{scratch_dir}/in", f"{scratch_dir}/state")
        assert as_set(found) == as_set(H.hourly_counts(open_shop(spark, f"{scratch_dir}/in").orders))
    counts = {r.hour: (r.n_orders, r.n_users)
              for r in found.withColumn("hour", F.date_format("window_start", "MM-dd HH")).collect()}
    assert counts["01-01 10"] == (2, 1) and counts["01-01 08"] == (1, 1)
    assert "01-08 10" not in counts


def test_dedup_keeps_the_first_valid_version_however_batches_are_cut(spark, scratch_dir):
    shop = make_shop(spark)
    lines = [(101, 10, 0, 0), (101, 10, 1, 0), (101, 10, 2, 0), (101, 10, 1, 0), (101, 10, 0, 0), (999, 1, 1, 0), (102, 7, 1, 1)]
    want = {(101, 10, 1, 0), (102, 7, 1, 1)}
    for cut in (1, 3, 7):
        folder = f"{scratch_dir}/{cut}"
        for name, table in shop.raw.items():
            if name != "prior_lines":
                table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        for at in range(0, len(lines), cut):
            spark.createDataFrame(lines[at:at + cut], S.LINES).coalesce(1).write.mode("append").parquet(f"{folder}/prior_lines.parquet")
            kept = L.order_lines_dedup_stream(spark, folder, f"{folder}/state")
        assert {tuple(r) for r in kept.collect()} == want
        bad = spark.read.parquet(f"{folder}/state/quarantine").select("add_to_cart_order", "rule").collect()
        assert sorted(map(tuple, bad)) == [(0, "bad_add_to_cart_order"), (1, "unknown_order"), (2, "conflicting_line")]


def test_dedup_stream_first_wins(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    split_copy(spark, data_dir("sf0.001"), folder, parts=2)
    kept = L.order_lines_dedup_stream(spark, folder, os.path.join(scratch_dir, "s"),
                                      max_files_per_trigger=1)
    n = kept.count()
    assert n == kept.select("order_id", "product_id").distinct().count()
    again = L.order_lines_dedup_stream(spark, folder, os.path.join(scratch_dir, "s"),
                                       max_files_per_trigger=1)
    assert again.count() == n


def test_upsert_matches_batch(spark, scratch_dir, monkeypatch):
    """Also after a stop in the third month, and when a month is applied again."""
    folder, table = data_dir("sf0.001"), f"{scratch_dir}/table"
    apply, applied = U.apply_month, []

    def stopping(spark, table_dir, month, *batch):
        applied.append(month)
        if len(applied) == 3:
            os.makedirs(f"{table_dir}/counts/month={month}/_temporary")
            raise KeyboardInterrupt
        apply(spark, table_dir, month, *batch)

    monkeypatch.setattr(U, "apply_month", stopping)
    with pytest.raises(KeyboardInterrupt):
        U.user_features_upsert(spark, folder, table)
    got = U.user_features_upsert(spark, folder, table)
    assert applied[2] == applied[3] and len(set(applied)) == len(applied) - 1
    shop = open_shop(spark, folder)
    want = Fe.user_features(shop.orders, Fe.order_history(shop))
    got = as_set(got)
    assert got == as_set(want)
    month = U._month()
    orders, lines = (t.withColumn("month", month) for t in (shop.orders, shop.timed_history))
    apply(spark, table, applied[-1], orders.where(F.col("month") == applied[-1]), lines.where(F.col("month") == applied[-1]))
    assert as_set(U.features_of(U.current(spark, table))) == got


def test_a_small_month_rewrites_few_buckets(spark, scratch_dir):
    shop = make_shop(spark)
    for month, users in (("2026-01", [1, 2, 3, 4]), ("2026-02", [2])):
        mine = F.col("user_id").isin(users)
        U.apply_month(spark, scratch_dir, month, shop.orders.where(mine), shop.timed_history.where(mine), 64)
    buckets = [len([d for d in os.listdir(f"{scratch_dir}/counts/month={m}") if d.startswith("bucket=")]) for m in ("2026-01", "2026-02")]
    assert buckets == [4, 1]
