"""Quality rules for documents, and for the hosts that they come from.

Each rule measures one fault of a text.  The failures of every rule are then
counted by host.  A host with few documents says little about itself, so its
failure rate is shrunk towards the rates of all hosts by a beta prior whose
two parameters are fitted to those rates, less what they differ by chance.  A host whose shrunk rate for some
rule passes ``HOST_LIMIT`` loses all its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.columns import table
from cartwise.llm.storage import saved
from cartwise.llm.text_blocks import SPACE, Block, blocks, mixed, runs_of
from cartwise.operators.sizing import checked_broadcast

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stutter")
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW_WORDS = 8
MIN_WORDS = 20
HOST_LIMIT = 0.5
BROADCAST_HOSTS = 100_000
MOST_WEIGHT = 1000.0  # documents that the prior weighs where hosts differ by chance alone

# The share of a text's words, in percent, that a rule allows.
MOST_REPEATED = 30
MOST_SYMBOLS = 20
MOST_STUTTER = 20


def rules() -> dict[str, Column]:
    """What each rule rejects, over the columns of ``MEASURES``."""
    share = lambda measure, percent: 100 * F.col(measure) > percent * F.col("n_words")
    return {"short": F.col("n_words") < MIN_WORDS, "repeats": share("n_repeat_words", MOST_REPEATED),
            "symbols": share("n_symbols", MOST_SYMBOLS), "stutter": share("n_stutter", MOST_STUTTER)}


def measure(block: Block) -> list[np.ndarray]:
    """The values of ``MEASURES`` for each text of the block."""
    total = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[block.bounds])
    start, end, first = block.words()
    sums = block.sums()
    words = mixed(block.hashes(sums, start, end))
    text = block.text_of(first)
    salt = mixed(np.arange(1, len(block) + 1, dtype=np.uint64))

    repeated = np.zeros(len(words) + 1, np.int64)
    windows = runs_of(words, WINDOW_WORDS)
    inside = np.flatnonzero(text[:len(windows)] == text[WINDOW_WORDS - 1:])
    _, which, times = np.unique(windows[inside] ^ salt[text[inside]], return_inverse=True, return_counts=True)
    twice = inside[times[which] > 1]
    np.add.at(repeated, twice, 1)
    np.add.at(repeated, twice + WINDOW_WORDS, -1)
    in_text = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[first])

    breaks = np.flatnonzero(block.data == 10)
    begins = np.sort(np.concatenate([block.bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, block.bounds[1:]]))
    of = np.searchsorted(np.sort(np.concatenate([breaks, block.bounds[1:]])), block.bounds[1:], "left")
    owner = np.repeat(np.arange(len(block)), np.diff(np.concatenate([[0], of + 1])))
    solid = np.concatenate([[0], np.cumsum(~SPACE[block.data])])
    full = solid[ends] > solid[begins]
    lines = mixed(block.hashes(sums, begins, ends)[full]) ^ salt[owner[full]]
    again = np.ones(len(lines), bool)
    again[np.unique(lines, return_index=True)[1]] = False

    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    return [np.diff(first), total(~SPACE[block.data] & (block.data & 0xC0 != 0x80)), total(SYMBOLS[block.data]),
            np.bincount(owner[full][again], minlength=len(block)), in_text(np.cumsum(repeated)[:-1] > 0), in_text(same)]


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` as (row, and the columns of ``MEASURES``); ``row`` holds the input row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(b) for b in blocks(batch.column("row").field("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *[pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)]],
                ["row", *MEASURES]) if found else batch.slice(0, 0)

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, "
                                + ", ".join(f"{m} long" for m in MEASURES))


def prior_weight(mean: float, spread: float, chance: float) -> float:
    """How many documents the prior of a host's failure rate weighs, by the moments of a beta-binomial.

    Rates of hosts differ by chance alone: by ``mean * (1 - mean) / n`` where a host has ``n``
    documents.  ``chance`` is the mean of ``1 / n``; only the spread beyond it tells hosts apart.
    """
    even = mean * (1 - mean)
    real = spread / even - chance if even > 0 else 0.0
    return min(MOST_WEIGHT, max(1.0, (1 - chance) / real - 1)) if real > 0 else MOST_WEIGHT


def host_verdicts(failures: DataFrame) -> DataFrame:
    """(host, rejected) from rows of a host and one 0/1 column for each rule."""
    names = [c for c in failures.columns if c != "host"]
    hosts = saved(failures.where("host is not null").groupBy("host")
                  .agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in names]), "hosts")
    rates = [f(F.col(c) / F.col("n")).alias(f"{c}_{k}") for c in names for k, f in (("mean", F.avg), ("spread", F.var_samp))]
    over = hosts.agg(F.avg(1 / F.col("n")).alias("chance"), *rates).first()
    rejected = F.lit(False)
    for c in names:
        mean = over[f"{c}_mean"] or 0.0
        weight = prior_weight(mean, over[f"{c}_spread"] or 0.0, over.chance or 1.0)
        rejected |= (F.col(c) + mean * weight) / (F.col("n") + weight) > HOST_LIMIT
    return hosts.select("host", rejected.alias("rejected"))


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """``docs`` as (row, measures, base_failed, kept).

    ``base_failed`` is the verdict of the rules for short and repetitive texts.
    ``kept`` also needs a text that passes the other rules and a host that is
    not rejected.  A null text has no words; a document without host is
    judged by itself.
    """
    checked = measured(docs)
    rule = rules()
    verdicts = host_verdicts(checked.select(F.col(f"row.{host}").cast("string").alias("host"),
                                            *[c.cast("int").alias(n) for n, c in rule.items()]))
    bad = verdicts.where("rejected").select("host", "rejected")
    failed = rule["short"] | rule["repeats"]
    return (checked.withColumn("host", F.col(f"row.{host}").cast("string"))
            .join(checked_broadcast(bad, limit_rows=BROADCAST_HOSTS), "host", "left")
            .select("row", *MEASURES, failed.alias("base_failed"),
                    (~failed & ~rule["symbols"] & ~rule["stutter"] & F.col("rejected").isNull()).alias("kept")))


def quality_rules_from(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and the verdict of every document."""
    judged = judge_documents(table(spark, folder, "documents").select("doc_id", "source", "text"))
    return judged.select("row.doc_id", *MEASURES[:5], "base_failed", "kept")
