"""Broadcast only what is proven small, and deal large tables into tasks of bounded size."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 2_000_000
DEFAULT_MAX_BYTES = 256 * 1024 * 1024
ROWS_PER_TASK = 1_000_000
MAX_ROWS_CONF = "cartwise.broadcast.maxRows"


def _row_width(df: DataFrame) -> int:
    width = 0
    for field in df.schema.fields:
        try:
            width += field.dataType.defaultSize()
        except Exception:
            width += 64
    return max(width, 8)


def max_rows(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(MAX_ROWS_CONF, None)
    return int(value) if value else DEFAULT_MAX_ROWS


def checked_broadcast(df: DataFrame, bound: DataFrame | None = None,
                      limit_rows: int | None = None, persist: bool = False) -> DataFrame:
    """Return ``broadcast(df)`` when it is provably small, else ``df`` itself.

    The row count of ``bound`` (an upper bound on ``df``'s rows, such as the
    raw Parquet table a dimension is cleaned from, whose count comes from file
    footers) is checked when given; otherwise ``df`` is counted, after being
    persisted when ``persist`` is set so the count is not paid twice.  Above
    the limit the caller's join stays a shuffle join, which adaptive execution
    may still convert once it has measured the shuffled size.
    """
    limit = limit_rows if limit_rows is not None else max_rows(df)
    if bound is None and persist:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    counted = bound if bound is not None else df
    n = counted.limit(limit + 1).count()
    if n <= limit and n * _row_width(df) <= DEFAULT_MAX_BYTES:
        return F.broadcast(df)
    return df


def dealt(df: DataFrame, *keys: str, bound: DataFrame | None = None) -> DataFrame:
    """``df`` hash-partitioned on ``keys``, with about ``ROWS_PER_TASK`` rows at most to a task.

    Adaptive execution sizes tasks by their compressed bytes.  Narrow rows compress so well
    that a task of a large table would aggregate and sort many millions of them in
    memory.  Smaller tables are left to it.  ``bound`` is as in ``checked_broadcast``.
    """
    spark = df.sparkSession
    parts = (df if bound is None else bound).count() // ROWS_PER_TASK + 1
    if parts <= spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    # Joins and aggregates keep this partitioning if it is no coarser than their own.
    return df.repartition(max(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)
