"""Top-n and per-group ranking.

A filter ``rank <= n`` over a ranking window lets Spark plan a
``WindowGroupLimit``: every partition keeps only its own top rows (ties
included) before the exchange, so even a global ranking moves at most
n-with-ties rows per partition to the final task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _order(by):
    return [F.col(c) if isinstance(c, str) else c for c in by]


def top_n_with_ties(df: DataFrame, n: int, by, rank_col: str = "rank",
                    partition_by=None) -> DataFrame:
    """Rows whose rank (1 + rows strictly ahead) is at most n; ties are kept.

    ``by`` lists order expressions, e.g. ``[F.desc('n_lines')]``.
    """
    w = Window.orderBy(*_order(by))
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*_order(by))
    return (df.withColumn(rank_col, F.rank().over(w).cast("int"))
            .where(F.col(rank_col) <= n))


def rank_within(df: DataFrame, partition_by, by, rank_col: str = "rank") -> DataFrame:
    """Consecutive ranks 1..m inside each group, in the given order."""
    w = Window.partitionBy(*partition_by).orderBy(*_order(by))
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))


def first_k_within(df: DataFrame, partition_by, by, k, rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group; ``k`` is a constant or a column."""
    ranked = rank_within(df, partition_by, by, rank_col)
    limit = F.lit(k) if isinstance(k, int) else (F.col(k) if isinstance(k, str) else k)
    return ranked.where(F.col(rank_col) <= limit)
