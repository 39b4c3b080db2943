"""How filters of a corpus interact: what each removes, in every order of applying them.

A document's fate depends only on the set of filters that it fails.  So the
corpus is counted once by part and set of failures; every order is then worked
out on these counts, a few for each part however large the corpus is.

For all orders at once: one matrix tells which filters a set of failures holds
(0 if so, else infinity), another the place of each filter in each order (the
inverse permutations).  Their min-plus product is the step at which each
order removes each set.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.columns import table

COUNTS = ("n", "good", "toxic")
RESULTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
REPEAT = "E"  # the filter for texts that an earlier document has
SPACES = r"[ \x09-\x0D]+"


def text_filters(text: Column) -> dict[str, Column]:
    """Name and failure condition of every filter that looks at one text."""
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": F.size(words) < 50,
            "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * capitals > 5 * F.char_length(text),
            "D": text.rlike(r"[#$%&*|]")}


def removal_steps(n_filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders as rows of filter numbers, and the step (from 0) at which each removes each set of failures.

    Sets are numbered by their bits; a set that no filter removes has step ``n_filters``.
    """
    orders = np.array(list(permutations(range(n_filters))), np.int64)
    place = np.argsort(orders, axis=1)
    fails = np.arange(1 << n_filters)[:, None] >> np.arange(n_filters) & 1
    outside = np.where(fails == 1, 0, n_filters)
    return orders, np.minimum((place[:, None, :] + outside[None, :, :]).min(axis=2), n_filters)


def audit_part(counts: np.ndarray, orders: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """``RESULTS`` for every order and step, from counts of ``COUNTS`` (columns) by set of failures (rows)."""
    n_orders, n = orders.shape
    lost = np.zeros((n_orders, n + 1, counts.shape[1]), np.int64)
    np.add.at(lost, (np.arange(n_orders)[:, None], steps), counts[None])
    removed = lost[:, :n, 0]
    kept = counts[:, 0].sum() - np.cumsum(removed, axis=1)
    sets = np.arange(len(counts))
    failing = np.array([counts[sets >> f & 1 == 1, 0].sum() for f in range(n)])
    shares = np.zeros(n, np.int64)
    np.add.at(shares, orders, removed)
    return np.stack([kept, removed, failing[orders] - removed, counts[1 << orders, 0],
                     lost[:, :n, 1], lost[:, :n, 2], shares[orders]], axis=2)


def audit(counted: DataFrame, names: list[str]) -> DataFrame:
    """Every part, order and step with ``RESULTS``, from rows (part, failures, n, good, toxic).

    ``failures`` has bit k set where filter ``names[k]`` fails.  The table holds
    all orders of the filters, so there should be seven at most.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders, steps = removal_steps(len(names))
        labels = pa.array(["".join(names[f] for f in order) for order in orders]).take(
            pa.array(np.repeat(np.arange(len(orders)), len(names))))
        step = pa.array(np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(orders)))
        for batch in batches:
            for part, sets in zip(batch.column("part"), batch.column("sets").to_pylist()):
                counts = np.zeros((1 << len(names), len(COUNTS)), np.int64)
                for s in sets:
                    counts[s["failures"]] = [s[c] for c in COUNTS]
                results = audit_part(counts, orders, steps).reshape(-1, len(RESULTS))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(step), pa.string()), labels, step,
                     *[pa.array(column) for column in results.T]], ["part", "filter_order", "step", *RESULTS])

    sets = (counted.groupBy("part", "failures").agg(*[F.sum(c).alias(c) for c in COUNTS])
            .groupBy("part").agg(F.collect_list(F.struct("failures", *COUNTS)).alias("sets")))
    return sets.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{r} long" for r in RESULTS))


def count_failures(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Documents by (part, failures) with how many there are, are good, and are toxic.

    A null text is empty, a null part is an empty string.  A document without
    label is neither good nor toxic; one with several is what any of them
    says.  A text is a repeat if the same text stands under a smaller id; a null
    id is the smallest, and rows that share id and text aren't repeats of
    each other.

    Copies are counted by text before they meet, so a text that much of the
    corpus shares is a few rows by then.
    """
    text = F.coalesce("text", F.lit(""))
    filters = text_filters(F.col("text"))
    failures = sum((F.coalesce(c, F.lit(False)).cast("int") * (1 << k) for k, c in enumerate(filters.values())), F.lit(0))
    rows = (docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text.alias("text"))
            .select("doc_id", "part", failures.alias("failures"), F.unhex(F.sha2("text", 256)).alias("same")))
    marked = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                          F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    flag = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    alike = ["same", "part", "failures", "good", "toxic"]
    by_id = (rows.join(marked, "doc_id", "left").select("doc_id", "same", "part", "failures", flag("good"), flag("toxic"))
             .groupBy("doc_id", *alike).agg(F.count("*").alias("n")))
    groups = by_id.groupBy(*alike).agg(F.min(F.struct("doc_id", "n")).alias("first"), F.sum("n").alias("n"))
    least = F.min(F.struct("first.doc_id")).over(Window.partitionBy("same"))
    firsts = F.when(F.col("first.doc_id").eqNullSafe(F.col("least.doc_id")), F.col("first.n")).otherwise(0)
    fates = F.inline(F.array(F.struct(F.col("failures"), F.col("firsts").alias("n")),
                             F.struct((F.col("failures") + (1 << len(filters))).alias("failures"), (F.col("n") - F.col("firsts")).alias("n"))))
    return (groups.withColumn("least", least).withColumn("firsts", firsts).select("part", "good", "toxic", fates)
            .where("n > 0").groupBy("part", "failures")
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")))


def filter_audit_from(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of five filters by source, over all documents."""
    counted = count_failures(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return audit(counted, [*text_filters(F.lit("")), REPEAT])
