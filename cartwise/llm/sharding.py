"""Deal documents into shards in a random order that can be computed.

Every document gets a global row number that depends on the table's rows alone,
not on files, partitions or the cluster.  A Feistel network then permutes the
numbers: place ``p`` of the permuted order is slot ``p // shards`` of shard
``p % shards``.  The shards' counts differ by one at most, and ``row_numbers_at``
tells which row stands in any slot without a look at the data.

The network works on pairs (left, right) of a grid that is hardly larger than the
table; a number that leaves the table goes through the network again until it
is back inside (cycle walking), which keeps the mapping one to one.

Only keys are numbered.  A text moves when ``write_shards`` writes it.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.columns import table
from cartwise.llm.storage import saved
from cartwise.llm.text_blocks import mixed

SHARDS = 16
SEED = 7
ROUNDS = 6
BUCKETS = 4096  # groups of rows that are numbered apart; their sizes are broadcast
COPIES_AT_ONCE = 1_000_000
ROWS_IN_FILE = 1_000_000


def permuted(numbers: np.ndarray, n: int, seed: int = SEED, inverse: bool = False) -> np.ndarray:
    """Each number's place (or each place's number) in a random order of 0 .. n-1."""
    high = isqrt(max(n, 1) - 1) + 1
    low = -(-n // high) if n else 1
    keys = mixed(mixed(np.full(ROUNDS, seed % 2**64, np.uint64)) + np.arange(ROUNDS, dtype=np.uint64))

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x // low, x % low
        for r in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
            half, size = (right, high) if r % 2 else (left, low)
            step = (mixed(half.astype(np.uint64) ^ keys[r]) % np.uint64(size)).astype(np.int64)
            step = -step if inverse else step
            if r % 2:
                left = (left + step) % high
            else:
                right = (right + step) % low
        return left * low + right

    out = network(np.asarray(numbers, np.int64))
    while (outside := np.flatnonzero(out >= n)).size:
        out[outside] = network(out[outside])
    return out


def row_numbers_at(shard: int, slots: np.ndarray, n: int, shards: int = SHARDS, seed: int = SEED) -> np.ndarray:
    """The row numbers of the given slots of one shard of a table with ``n`` rows."""
    return permuted(np.asarray(slots, np.int64) * shards + shard, n, seed, inverse=True)


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``copy`` (0, 1, .. among equal rows) and ``number``, from 0 without gaps.

    Equal rows are counted before they move, so that no row repeated very
    often gathers in one task.
    """
    columns = rows.columns
    bits = [part for c in columns for part in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    kinds = saved(rows.groupBy(*[F.col(f"`{c}`") for c in columns]).agg(F.count("*").alias("copies"))
                  .withColumn("mix", F.xxhash64(*bits)).withColumn("bucket", F.pmod("mix", F.lit(BUCKETS))), "rows")
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (kinds.groupBy("bucket").agg(F.sum("copies").alias("size"))
              .select("bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start")))
    inside = (Window.partitionBy("bucket").orderBy("mix", *[F.col(f"`{c}`") for c in columns])
              .rowsBetween(Window.unboundedPreceding, -1))
    last = F.col("copies") - 1
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.floor(last / COPIES_AT_ONCE)))
    some = F.sequence(F.col("part") * COPIES_AT_ONCE, F.least(last, (F.col("part") + 1) * COPIES_AT_ONCE - 1))
    return (kinds.withColumn("within", F.coalesce(F.sum("copies").over(inside), F.lit(0)))
            .join(F.broadcast(starts), "bucket").withColumn("part", part).withColumn("copy", F.explode(some))
            .select(*[F.col(f"`{c}`") for c in columns], "copy",
                    (F.col("start") + F.col("within") + F.col("copy")).alias("number")))


def shard_places(rows: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``rows`` with ``copy``, ``number``, ``shard`` and ``slot``; an empty table stays empty.

    Any column may be null.  Equal rows are interchangeable: each has a place of its own.
    """
    n = rows.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), n, seed))

    return (numbered(rows).withColumn("place", place("number"))
            .withColumn("shard", (F.col("place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("place") / shards)).drop("place"))


KEY = ("doc_id", "size", "text_crc32")


def text_keys(docs: DataFrame, *more: Column) -> DataFrame:
    """The columns of ``KEY`` and ``more``; a null text is empty, and ``size`` is one byte more than the text."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), *more)


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, seed: int = SEED) -> None:
    """Write ``docs`` as (row, slot) in one folder ``shard=k`` for each shard, in order of their slots.

    ``row`` holds the input row with all its columns.  ``folder`` must not exist yet.
    """
    places = shard_places(text_keys(docs), shards, seed)
    rows = text_keys(docs, F.struct("*").alias("row"))
    copy = F.row_number().over(Window.partitionBy(*KEY).orderBy(F.xxhash64("row"))) - 1
    rows = rows.withColumn("copy", copy)
    same = rows["copy"] == places["copy"]
    for c in KEY:
        same &= rows[c].eqNullSafe(places[c])
    (rows.join(places, same).select("row", "shard", "slot")
     .repartition("shard", F.floor(F.col("slot") / ROWS_IN_FILE)).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder))


def sharding_from(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size and checksum, its shard and its slot there, with equal counts in all shards."""
    placed = shard_places(text_keys(table(spark, folder, "documents")))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
