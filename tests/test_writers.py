"""Files that the jobs write, read back; and model outputs that feed them (customers are made up)."""

import glob
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwise.operators import sizing
from cartwise.plans import evaluation as E
from cartwise.plans import features as Fe
from cartwise.plans import reports as R
from cartwise.plans.evaluation import write_submission
from cartwise.sources.tables import open_clean, open_shop
from cartwise.sources.validation import load_validated_dataset
from tests.fixtures import rows
from tests.test_deliveries import written


def lines_of(folder):
    return [x for f in sorted(glob.glob(f"{folder}/part-*")) for x in open(f, encoding="utf-8").read().splitlines()]


def test_submission_is_sorted_and_unquoted(spark, scratch_dir):
    table = spark.createDataFrame([(3, "1 2"), (1, "None"), (2, "7")], "order_id long, products string")
    for _ in range(2):
        write_submission(table, f"{scratch_dir}/s")
    lines = lines_of(f"{scratch_dir}/s")
    assert [x for x in lines if x != "order_id,products"] == ["1,None", "2,7", "3,1 2"] and lines[0] == "order_id,products"


def test_validated_tables_serve_every_job(spark, scratch_dir):
    folder = written(spark, f"{scratch_dir}/in")
    load_validated_dataset(spark, folder, f"{scratch_dir}/out")
    clean, shop = open_clean(spark, f"{scratch_dir}/out/clean"), open_shop(spark, folder)
    assert rows(Fe.product_features(Fe.order_history(clean))) == rows(Fe.product_features(Fe.order_history(shop)))
    assert rows(R.basket_sizes(clean.prior_lines, clean.train_lines)) == rows(R.basket_sizes(shop.prior_lines, shop.train_lines))


def test_candidates_are_built_once_for_all_jobs_and_again_for_new_files(spark, scratch_dir, monkeypatch):
    folder, built = written(spark, scratch_dir), []
    build = Fe.candidate_features
    monkeypatch.setattr(Fe, "candidate_features", lambda *args: built.append(1) or build(*args))
    table = Fe.write_candidate_feature_table(spark, folder, f"{scratch_dir}/out")
    before = rows(Fe.candidate_feature_table_from(spark, folder), "order_id", "product_id")
    assert Fe.feature_column_profile_from(spark, folder).count() == len(Fe.CANDIDATE_COLUMNS)
    assert len(built) == 1 and rows(table, "order_id", "product_id") == before
    spark.createDataFrame([(301, 20, 2, 0)], Fe.open_shop(spark, folder).raw["prior_lines"].schema).coalesce(1).write.mode(
        "append").parquet(f"{folder}/prior_lines.parquet")
    assert (302, 20) in rows(Fe.candidate_feature_table_from(spark, folder), "order_id", "product_id")
    assert len(built) == 2


def test_no_stored_table_repeats_what_all_candidates_of_a_product_share(spark, scratch_dir):
    folder = written(spark, scratch_dir)
    assert Fe.candidate_feature_table_from(spark, folder).count()
    kept = Fe.open_shop(spark, folder)._kept
    by_candidate = set(kept["pair_candidates"].columns)
    assert {"order_id", "product_id", "up_orders"} <= by_candidate
    assert not by_candidate & {*Fe.VECTOR_COLUMNS, "prod_orders"}


def test_candidates_are_read_off_the_customers_rows_and_move_once_to_be_ranked(spark, scratch_dir):
    shop = Fe.open_shop(spark, written(spark, scratch_dir))

    def moves(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")

    found = Fe.pair_candidates(shop)
    assert moves(found) == 0
    assert {(r.order_id, r.product_id): r.reordered for r in found.where("eval_set = 'train'").collect()} == {
        (104, 10): 1, (104, 20): 1, (104, 30): 0, (403, 20): 0, (403, 30): 0}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        counts = spark.range(5).select(F.col("id").alias("user_id"), F.lit(1).alias("k"))
        assert moves(E.select_by_count(found, counts)) == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_large_tables_are_dealt_into_tasks_of_bounded_size(spark, monkeypatch):
    rows_ = spark.range(1000)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    assert sizing.dealt(rows_, "id").rdd.getNumPartitions() == 101
    assert sizing.dealt(rows_, "id", bound=spark.range(5000)).rdd.getNumPartitions() == 501


def test_shopping_report_writes_every_section(spark, scratch_dir):
    folder = written(spark, f"{scratch_dir}/in")
    paths = R.write_shopping_report(spark, folder, f"{scratch_dir}/out")
    sections = R.shopping_report(open_shop(spark, folder))
    assert paths.keys() == sections.keys()
    for name, path in paths.items():
        assert rows(spark.read.parquet(path)) == rows(sections[name]), name
    assert rows(spark.read.parquet(paths["reorder_share"]), "reordered") == [(0,), (1,)]
