"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns a
DataFrame, which is written as Parquet before the next stage reads it.  All
but the last keep the columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.decontaminate import find_items
from cartwise.llm.jaccard_join import drop_near_copies
from cartwise.llm.line_dedup import drop_repeated_lines
from cartwise.llm.packing import packed_documents
from cartwise.llm.quality_rules import judge_documents
from cartwise.session import checkpoint_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from a host that does."""
    return judge_documents(docs).where("kept").select("row.*")


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has."""
    changed = drop_repeated_lines(docs)
    values = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return changed.select(*[values.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").select(F.col("item_id").alias("id"), "text")
    return find_items(docs, items).where(F.size("hit") == 0).select("row.*")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's pieces with their tokens and their places in sequences of 1,024 tokens."""
    pieces = packed_documents(docs.select(F.col("doc_id").alias("id"), "text"), with_ids=True)
    return pieces.withColumnRenamed("id", "doc_id")


STAGES = [("quality_rules", quality), ("line_dedup", lines), ("near_copies", near_copies),
          ("decontamination", decontamination), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{base.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
