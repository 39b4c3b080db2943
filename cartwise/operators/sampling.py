"""Seeded, partition-independent sampling, splitting and numbering.

Every row gets a pseudo-random key ``md5('<seed>:<row key>')``.  Ranking rows
by that key gives a uniformly random order that depends only on the seed and
the data, never on partitioning or file order.  The global rank is computed
without a single-partition window: rows are bucketed by the first hex digits
of their key, buckets are counted (a small table), cumulative bucket offsets
are broadcast back, and rows are numbered inside their bucket.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import hash_bucket, seeded_hash
from cartwise.operators.sizing import checked_broadcast

DEFAULT_SEED = 1234
SAMPLE_DIGITS = 4  # of the hash, which make 65,536 buckets
MOST_STRATA = 1000  # whose cut-off hashes are broadcast


def _bucket_digits(n_rows: int) -> int:
    """Hex digits so that about sqrt(n) buckets hold about sqrt(n) rows each."""
    if n_rows <= 1:
        return 1
    digits = math.ceil(math.log(math.sqrt(n_rows), 16))
    return max(1, min(digits, 6))


def hash_rank(df: DataFrame, keys, seed=DEFAULT_SEED, strata=(), rank_col="_rank",
              size_col="_stratum_n", n_rows: int | None = None) -> DataFrame:
    """Add the row's rank (1..m) in seeded random order within its stratum.

    ``keys`` must identify a row.  ``size_col`` holds the stratum size m.
    """
    strata = list(strata)
    keyed = df.withColumn("_h", seeded_hash(seed, *keys))
    if n_rows is None:
        n_rows = df.count()
    digits = _bucket_digits(n_rows)
    keyed = keyed.withColumn("_b", hash_bucket("_h", digits))
    counts = keyed.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(*strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*strata)
    offsets = counts.select(*strata, "_b",
                            F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"),
                            F.sum("_bn").over(whole).alias(size_col))
    inner = Window.partitionBy(*strata, "_b").orderBy("_h", *keys)
    numbered = keyed.withColumn("_r", F.row_number().over(inner))
    joined = numbered.join(checked_broadcast(offsets, persist=True), [*strata, "_b"])
    return joined.select(*df.columns, (F.col("_off") + F.col("_r")).cast("long").alias(rank_col),
                         size_col)


def exact_sample(df: DataFrame, fraction: float, keys, seed=DEFAULT_SEED) -> DataFrame:
    """Exactly round(fraction * n) rows, every subset of that size equally likely.

    The result is a plain filter on the seeded hash: rows are counted by the
    first digits of their hash, then only the bucket with the last sampled row
    is looked at more closely, so no row moves to be sampled.
    """
    hashed = df.withColumn("_h", seeded_hash(seed, *keys))
    bucket = F.substring("_h", 1, SAMPLE_DIGITS)

    def upto(rows: DataFrame, key: str) -> DataFrame:
        running = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return rows.groupBy(key).agg(F.count("*").alias("n")).withColumn("upto", F.sum("n").over(running))

    cut = (upto(hashed.select(bucket.alias("bucket")), "bucket")
           .withColumn("total", F.sum("n").over(Window.partitionBy()))
           .withColumn("k", F.floor(F.lit(float(fraction)) * F.col("total") + 0.5))
           .where(F.col("upto") >= F.least(F.greatest("k", F.lit(1)), "total"))
           .orderBy("bucket").first())
    if cut is None or cut.k >= cut.total:
        return df
    if cut.k <= 0:
        return df.limit(0)
    need = cut.k - (cut.upto - cut.n)
    last = (upto(hashed.where(bucket == cut.bucket).select("_h"), "_h").where(F.col("upto") >= need)
            .orderBy("_h").first())
    if last.upto <= need:
        return hashed.where(F.col("_h") <= last["_h"]).drop("_h")
    # Rows with equal keys share a hash; some of those at the cut stay out.
    ranked = hash_rank(df, keys, seed)
    return ranked.where(F.col("_rank") <= cut.k).drop("_rank", "_stratum_n")


def _stratum_cuts(hashed: DataFrame, strata: list, p: float) -> DataFrame | None:
    """(strata.., _cut): the hash of each stratum's last chosen row, or None where only ranking tells.

    Rows are counted by the first digits of their hash; then only the digits
    that hold a stratum's last chosen row are looked at more closely.
    """
    spark, bucket = hashed.sparkSession, F.substring("_h", 1, SAMPLE_DIGITS)

    def last(rows: DataFrame, key: str, need) -> DataFrame:
        """The first ``key`` up to which a stratum has ``need`` rows, and how many of them are missing before it."""
        running = Window.partitionBy(*strata).orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return (rows.groupBy(*strata, key).agg(F.count("*").alias("_n"), F.first("_need", ignorenulls=True).alias("_need"))
                .withColumn("_upto", F.sum("_n").over(running)).withColumn("_need", need)
                .where((F.col("_upto") >= F.col("_need")) & (F.col("_upto") - F.col("_n") < F.col("_need")))
                .select(*strata, key, (F.col("_need") - F.col("_upto") + F.col("_n")).alias("_need"), "_n"))

    whole = F.sum("_n").over(Window.partitionBy(*strata))
    found = last(hashed.select(*strata, bucket.alias("_b"), F.lit(None).cast("long").alias("_need")), "_b",
                 F.ceil(whole * F.lit(float(p)) - F.lit(1e-9)))
    rows = found.limit(MOST_STRATA + 1).collect()
    if len(rows) > MOST_STRATA:
        return None
    buckets = F.broadcast(spark.createDataFrame(rows, found.schema).drop("_n"))
    near = hashed.select(*strata, "_h", bucket.alias("_b")).join(buckets, _same_strata(hashed, buckets, strata) & (bucket == buckets["_b"]))
    cuts = last(near.select(*[hashed[c] for c in strata], "_h", "_need"), "_h", F.max("_need").over(Window.partitionBy(*strata)))
    rows = cuts.collect()
    if any(r["_n"] > r["_need"] for r in rows):
        return None  # rows with equal keys share a hash, and some of them stay out
    return spark.createDataFrame(rows, cuts.schema).select(*strata, F.col("_h").alias("_cut"))


def _same_strata(a: DataFrame, b: DataFrame, strata: list) -> Column:
    return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in strata], F.lit(True))


def stratified_split(df: DataFrame, strata, p: float, keys, seed=DEFAULT_SEED,
                     part_col: str = "part", chosen: str = "holdout",
                     rest: str = "fit") -> DataFrame:
    """Mark exactly ceil(p * m) random rows of each stratum of m rows as ``chosen``.

    Each row is compared with the cut-off hash of its stratum, so no row moves.
    With more than ``MOST_STRATA`` strata, or repeated keys at a cut, rows are ranked.
    """
    strata = list(strata)
    hashed = df.withColumn("_h", seeded_hash(seed, *keys))
    cuts = _stratum_cuts(hashed, strata, p)
    if cuts is not None:
        inside = F.coalesce(F.col("_h") <= F.col("_cut"), F.lit(False))
        return (hashed.join(F.broadcast(cuts), _same_strata(hashed, cuts, strata), "left")
                .select(*[hashed[c] for c in df.columns], F.when(inside, chosen).otherwise(rest).alias(part_col)))
    ranked = hash_rank(df, keys, seed, strata=strata)
    take = F.ceil(F.col("_stratum_n") * F.lit(float(p)) - F.lit(1e-9))
    return (ranked.withColumn(part_col, F.when(F.col("_rank") <= take, chosen).otherwise(rest))
            .drop("_rank", "_stratum_n"))


def numbered(df: DataFrame, keys, seed=DEFAULT_SEED, strata=(), id_col="row_id") -> DataFrame:
    """Consecutive ids 1..m within each stratum, in seeded random order."""
    return hash_rank(df, keys, seed, strata=strata, rank_col=id_col).drop("_stratum_n")
