"""Raw tables from headed CSV exports, read with declared types.

An export is UTF-8 with commas; fields with commas, quotes or line breaks are
quoted and inner quotes doubled.  An empty field is null, two quotes are an
empty text, and times are UTC.  A value that does not fit its type stops the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.sources import schemas as S
from cartwise.sources.tables import ShopData

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
EXPORTED = tuple(name for name in S.TABLES if name != "product_vectors")
# Names may hold line breaks, so these files cannot be split among tasks; the large tables can.
FREE_TEXT = ("products", "aisles", "departments")
# Stands for an empty field while reading, which tells it from an empty text.
NULL_MARK = "\u0000"


def read_csv_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One exported table, unchanged: a file or folder ``<name>.csv``."""
    return (spark.read.schema(S.TABLES[name])
            .options(header=True, quote='"', escape='"', nullValue=NULL_MARK, emptyValue="", mode="FAILFAST",
                     multiLine=name in FREE_TEXT, timestampFormat=TIME_FORMAT, timeZone="UTC")
            .csv(f"{folder.rstrip('/')}/{name}.csv"))


def open_csv_shop(spark: SparkSession, folder: str) -> ShopData:
    """The exports as the tables that every job takes.

    They hold no product vectors; ``candidate_features_trained_vectors`` trains its own.
    """
    return ShopData(spark, {name: read_csv_table(spark, folder, name) for name in EXPORTED})
