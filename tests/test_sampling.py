"""Seeded samples and splits: exact sizes, determinism, completeness."""

import math

from pyspark.sql import functions as F

from cartwise.operators.sampling import exact_sample, numbered, stratified_split


def frame(spark, n=5000):
    return spark.range(n).select(F.col("id").alias("k"), (F.col("id") % 7 == 0).cast("int").alias("y"))


def test_exact_size_and_determinism(spark):
    df = frame(spark)
    a = exact_sample(df, 0.1, ["k"], seed=7)
    b = exact_sample(df.repartition(13).orderBy(F.rand(3)), 0.1, ["k"], seed=7)
    ka = sorted(r.k for r in a.collect())
    assert len(ka) == 500
    assert ka == sorted(r.k for r in b.collect())
    other = sorted(r.k for r in exact_sample(df, 0.1, ["k"], seed=8).collect())
    assert other != ka


def test_rounding_half_up(spark):
    assert exact_sample(frame(spark, 25), 0.1, ["k"]).count() == 3


def test_sample_edges(spark):
    assert exact_sample(frame(spark, 0), 0.1, ["k"]).count() == 0
    assert exact_sample(frame(spark, 3), 0.1, ["k"]).count() == 0
    assert exact_sample(frame(spark, 9), 1.0, ["k"]).count() == 9
    repeated = frame(spark, 1).crossJoin(spark.range(10)).select("k", "y")
    assert exact_sample(repeated, 0.3, ["k"]).count() == 3


def test_sample_is_a_filter_without_shuffle(spark):
    plan = exact_sample(frame(spark), 0.1, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "Filter" in plan and "Exchange" not in plan


def test_stratified_split_counts(spark):
    df = frame(spark)
    split = stratified_split(df, ["y"], 0.25, ["k"], seed=1).cache()
    assert split.count() == 5000
    for y, m in [(r.y, r.m) for r in df.groupBy("y").agg(F.count("*").alias("m")).collect()]:
        held = split.where((F.col("y") == y) & (F.col("part") == "holdout")).count()
        assert held == math.ceil(0.25 * m)


def test_numbering_is_consecutive(spark):
    ids = sorted(r.row_id for r in numbered(frame(spark, 777), ["k"]).collect())
    assert ids == list(range(1, 778))
