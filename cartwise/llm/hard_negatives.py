"""Hard negatives for contrastive training, found exactly by maximum inner product search.

Anchors that point the same way share a cluster.  For the whole cluster each
list of candidates is sorted once, by an upper bound of the inner product with
any member: the triangle inequality for angles bounds it by the candidate's
angle to the cluster's centre and the widest angle of a member.  Every member
walks that list and stops at the first bound below its worst result so far:
nothing further down can be better.

Anchors are taken in blocks of bounded size, which are broadcast; the candidates
stay where they are, and each task keeps a few results for each anchor.  The first pass
over the candidates finds the positives, the second one negatives whose score
lies in a band below the positive's.

Vectors hold whole numbers in double precision, so that scores are exact as long as they
stay below 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.columns import table
from cartwise.llm.storage import saved

POSITIVES = 5
NEGATIVES = 3
LOW, HIGH = 50, 95  # a negative's score, in percent of the positive's
ANCHORS_AT_ONCE = 8192
CLUSTER_MEMBERS = 64
FIRST_STEP, LONGEST_STEP = 128, 4096  # candidates that a cluster scores at once
NO_ID = np.iinfo(np.int64).max
FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; those shorter than ``width`` end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def clusters(vectors: np.ndarray, rounds: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's cluster and the clusters' unit centres, by k-means on angles."""
    units = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    centres = units[::CLUSTER_MEMBERS].copy()
    for _ in range(rounds):
        of = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, of, units)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-300), centres)
    return np.argmax(units @ centres.T, axis=1), centres


def angles(vectors: np.ndarray, norms: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ centre / np.maximum(norms, 1e-300), -1, 1))


class Block:
    """Anchors with the bands in which each looks for results, and the best results so far.

    ``low`` and ``high`` bound the scores of band ``b`` of anchor ``a``, ends included.
    """

    def __init__(self, ids, labels, vectors, low, high, same_label: bool, k: int):
        self.ids, self.labels, self.vectors, self.low, self.high = ids, labels, vectors, low, high
        self.same_label, self.k = same_label, k
        self.norms = np.linalg.norm(vectors, axis=1)
        of, centres = clusters(vectors)
        self.groups = [(np.flatnonzero(of == c), centre) for c, centre in enumerate(centres) if (of == c).any()]

    def start(self) -> None:
        self.scores = np.full((*self.low.shape, self.k), -np.inf)
        self.found = np.full(self.scores.shape, NO_ID)

    def search(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Let every cluster walk the list of these candidates."""
        norms = np.linalg.norm(vectors, axis=1)
        for members, centre in self.groups:
            widest = angles(self.vectors[members], self.norms[members], centre)[self.norms[members] > 0].max(initial=0)
            bound = norms * np.cos(np.maximum(0, angles(vectors, norms, centre) - widest))
            order, at, step = np.lexsort((ids, -bound)), 0, FIRST_STEP
            while at < len(order) and len(members):
                # Scores are whole numbers, so half of one outweighs all rounding.
                worst = np.maximum(self.scores[members, :, -1], self.low[members])
                worst = np.where(self.low[members] <= self.high[members], worst, np.inf).min(axis=1)
                members = members[self.norms[members] * bound[order[at]] + 0.5 >= worst]
                part = order[at:at + step]
                self.compare(members, ids[part], labels[part], vectors[part])
                at, step = at + step, min(2 * step, LONGEST_STEP)

    def compare(self, members: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.vectors[members] @ vectors.T
        allowed = (self.labels[members, None] == labels) == self.same_label
        allowed &= self.ids[members, None] != ids
        for band in range(self.low.shape[1]):
            least = np.maximum(self.scores[members, band, -1], self.low[members, band])
            row, column = np.nonzero(allowed & (scores >= least[:, None]) & (scores <= self.high[members, band, None]))
            if not len(row):
                continue
            touched, row = np.unique(row, return_inverse=True)
            old = members[touched]
            row = np.concatenate([np.repeat(np.arange(len(old)), self.k), row])
            score = np.concatenate([self.scores[old, band].ravel(), scores[touched][row[len(old) * self.k:], column]])
            id_ = np.concatenate([self.found[old, band].ravel(), ids[column]])
            order = np.lexsort((id_, -score, row))
            rank = np.arange(len(order)) - np.searchsorted(row[order], np.arange(len(old)))[row[order]]
            best = order[rank < self.k]
            self.scores[old, band] = score[best].reshape(-1, self.k)
            self.found[old, band] = id_[best].reshape(-1, self.k)


def results(block: Block, candidates: DataFrame, width: int, positives: np.ndarray, scores: np.ndarray) -> DataFrame:
    """Best candidates (``FOUND``) of every anchor and band, a few from each task; a band has a positive and its score."""
    shared = candidates.sparkSession.sparkContext.broadcast((block, positives, scores))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, positives, scores = shared.value
        block.start()
        for batch in batches:
            block.search(batch.column("id").to_numpy(), batch.column("label").to_numpy(), matrix(batch.column("vector"), width))
        anchor, band, k = np.nonzero(block.found != NO_ID)
        columns = [block.ids[anchor], positives[anchor, band], scores[anchor, band], block.found[anchor, band, k],
                   block.scores[anchor, band, k].astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in FOUND.split(", ")])

    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return (candidates.select("id", "label", "vector").mapInArrow(run, FOUND)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= block.k))


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low: int = LOW, high: int = HIGH) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from rows (id, label, vector).

    A score is the inner product with the anchor; higher scores come first, then smaller
    ids.  Anchors are the rows for which ``anchor`` holds.  Their positives are the best
    other rows of their label; negatives are the best rows of other labels with
    ``low`` to ``high`` percent of the positive's score.

    Rows with a null id, label or vector, or with a component that is null or not finite, take no part.
    Components are rounded down.  Rows that share an id count once, as the smallest of them.
    """
    spark = rows.sparkSession
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(F.col("vector").cast("array<double>"), lambda x: F.floor(x).cast("double"))
    usable = rows.select("id", "label", "vector", F.coalesce(anchor, F.lit(False)).alias("anchor")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()).where(~odd)
    table_ = saved(usable.groupBy("id").agg(F.min(F.struct("label", whole.alias("vector"), "anchor")).alias("row"))
                   .select(F.col("id").cast("long"), F.col("row.label").cast("long").alias("label"), "row.vector", "row.anchor"),
                   "vectors")
    size = table_.agg(F.count_if("anchor").alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    blocks = -(-size.anchors // ANCHORS_AT_ONCE)
    of_block = F.pmod(F.xxhash64("id"), F.lit(max(1, blocks)))
    found = spark.createDataFrame([], f"{FOUND}, rank int")
    for b in range(blocks):
        anchors = table_.where("anchor").where(of_block == b).select("id", "label", "vector").toArrow().combine_chunks()
        if not len(anchors):
            continue
        ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        vectors = matrix(anchors["vector"].combine_chunks(), size.width)
        everywhere = np.full((len(ids), 1), np.inf)
        first = results(Block(ids, labels, vectors, -everywhere, everywhere, True, positives), table_, size.width,
                        np.zeros((len(ids), 1), np.int64), np.zeros((len(ids), 1), np.int64)).toArrow()
        place, rank = np.searchsorted(np.sort(ids), first["anchor_id"].to_numpy()), first["rank"].to_numpy() - 1
        place = np.argsort(ids)[place]
        good, score = np.full((len(ids), positives), NO_ID), np.full((len(ids), positives), -1, np.int64)
        good[place, rank], score[place, rank] = first["id"].to_numpy(), first["score"].to_numpy()
        # Whole scores s with low * p <= 100 * s <= high * p; a negative p has none.
        floor, cap = -(-low * score // 100), high * score // 100
        negative = Block(ids, labels, vectors, floor.astype(float), np.where(score < 0, -np.inf, cap), False, negatives)
        found = found.unionByName(saved(results(negative, table_, size.width, good, score), "negatives"))
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))


def hard_negatives_from(spark: SparkSession, folder: str) -> DataFrame:
    """Three hard negatives for each of five positives of every 50th vector, in units of 1/256 for each component.

    Every seventh vector takes the next label, so that some labels are wrong, as in collected data.
    """
    rows = table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    scaled = F.transform("embedding", lambda x: x.cast("double") * 256)
    return hard_negatives(rows.select(F.col("vec_id").alias("id"), label.alias("label"), scaled.alias("vector")),
                          F.col("id") % 50 == 0)
