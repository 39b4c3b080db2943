"""Drop lines that many documents repeat.

Every line is normalised (outer white space stripped, A-Z lower-cased) and
hashed; hashes are aggregated to their first and last document, which tells
whether more than one document holds the line without collecting any group.
A repeated line stays in the first document (smallest id) that holds it.

Only hashes and positions are exploded and shuffled; the text itself moves
once, when a document meets the positions it loses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.columns import ascii_lower, row_key, table
from cartwise.llm.storage import saved

MIN_CHARS = 10
ASCII_SPACE = " \t\n\x0b\x0c\r"


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` as (row, text, n_lines, n_dropped): the text without repeated lines.

    ``row`` holds the input row, whatever its columns are called.  A null text
    is one empty line.  Rows with the same id are one document: they do not
    make each other's lines repeated.  A null id sorts before all others.
    """
    rows = docs.select(F.struct("*").alias("row"), F.struct("doc_id").alias("id"),
                       F.coalesce("text", F.lit("")).alias("text"),
                       row_key("doc_id", "text").alias("key"))
    stripped = F.transform(F.split("text", "\n", -1), lambda line: F.btrim(line, F.lit(ASCII_SPACE)))
    lines = saved(rows.select("id", "key", F.posexplode(stripped).alias("pos", "line"))
                  .where(F.char_length("line") >= min_chars)
                  .select("id", "key", "pos", F.unhex(F.md5(ascii_lower(F.col("line")))).alias("line")), "lines")
    repeated = (lines.groupBy("line").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                .where("first < last").select("line", "first"))
    dropped = (lines.join(repeated, "line").where("id > first")
               .groupBy("key").agg(F.collect_set("pos").alias("drop")))
    split = F.split("text", "\n", -1)
    keep = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "drop")
    return (rows.join(dropped, "key", "left")
            .select("row", "text", "drop", split.alias("lines"))
            .select("row",
                    F.when(F.col("drop").isNull(), F.col("text"))
                    .otherwise(F.array_join(F.transform(keep, lambda i: F.get("lines", i)), "\n"))
                    .alias("text"),
                    F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("drop"), F.lit(0)).cast("long").alias("n_dropped")))


def line_dedup_from(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and the digest of the kept text."""
    kept = drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
