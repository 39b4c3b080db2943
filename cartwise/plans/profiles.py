"""Column profiles of the raw input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.sources import schemas as S
from cartwise.sources.tables import read_table


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column: Spark type, rows, non-null values and exact distinct values.

    One aggregate per table computes every column's counts in a single scan.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("_n")]
        for i, c in enumerate(cols):
            aggs += [F.count(F.col(c)).alias(f"_nn{i}"), F.count_distinct(F.col(c)).alias(f"_nd{i}")]
        row = df.agg(*aggs)
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        stack = ", ".join(f"'{c}', '{types[c]}', `_nn{i}`, `_nd{i}`" for i, c in enumerate(cols))
        parts.append(row.selectExpr(
            f"'{name}' AS table_name",
            f"stack({len(cols)}, {stack}) AS (column_name, data_type, n_non_null, n_distinct)",
            "_n AS n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "data_type", F.col("n_rows").cast("long"),
                      F.col("n_non_null").cast("long"), F.col("n_distinct").cast("long"))


def table_profile_from(spark: SparkSession, folder: str) -> DataFrame:
    return table_profile({name: read_table(spark, folder, name) for name in S.TABLES})


def _profile_sql() -> str:
    parts = []
    for name, schema in S.TABLES.items():
        for f in schema.fields:
            parts.append(
                f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, "
                f"'{f.dataType.simpleString()}' AS data_type, count(*) AS n_rows, "
                f"count({f.name}) AS n_non_null, count(DISTINCT {f.name}) AS n_distinct FROM {name}")
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = _profile_sql()
