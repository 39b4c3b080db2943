"""Column expressions that several text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Text with only A-Z lower-cased; other letters keep their case.

    ``lower`` is many times faster than ``translate`` and gives the same for
    texts without other capitals.
    """
    other_capitals = text.rlike(r"[^\x00-\x7F]") & text.rlike(r"[\p{javaUpperCase}\p{javaTitleCase}&&[^A-Z]]")
    return F.when(other_capitals, F.translate(text, string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.lower(text))


def row_key(*parts) -> Column:
    """A 16-byte key that equal rows share; nulls are left out of it."""
    return F.unhex(F.md5(F.concat_ws("\0", *[F.col(p).cast("string") for p in parts])))


def table(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
