"""Exact Jaccard join of word-shingle sets by pivots, regions and windows.

Jaccard distance is a metric.  The pivots are the sets of a single shingle:
a document is nearer than 1 to exactly the pivots whose shingle it has.  Its
home region is that of its rarest shingle.  A document within the allowed
distance of it lacks at most a fixed share of its shingles, so it has one of
the first ``n - ceil(similarity * n) + 1`` in the same order; every document
is therefore replicated to the regions of that many pivots, its window, and
any two that link meet in at least one region.

Regions that share their smallest member are joined together.  One that is too
large for a task is split into blocks, and every pair of blocks is joined on
its own.  Before texts move, each member is compared with the others by its
distances to a few fixed pivots, the classes of shingles by hash: the triangle
inequality drops members that can link with nobody in the region.  The rest
are compared exactly.  A joined region returns a spanning tree of its links
instead of all pairs, and connected components put the regions together.

Documents with equal sets are one node of the graph.  The order of shingles by
rarity only decides how large regions are, never which documents link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.columns import table
from cartwise.llm.components import components
from cartwise.llm.storage import saved
from cartwise.llm.text_blocks import FOLDED, blocks, mixed, runs_of

SHINGLE_WORDS = 5
PERCENT = 80
REGION_DOCUMENTS = 2048  # that are joined at once
BIN_DOCUMENTS = 4096  # of small regions that share a task
LEAST_CLASSES = 64
COMMON_SHINGLES = 1 << 20  # that are put last in the order of rarity, 8 bytes each


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text; A-Z count as a-z.

    A text of fewer words has the whole sequence as its only shingle, and a
    text without words or a null has none.
    """
    for block in blocks(texts):
        start, end, first = block.words()
        hashes = block.hashes(block.sums(FOLDED), start, end)
        runs = runs_of(hashes, words)
        for a, z in zip(first[:-1], first[1:]):
            if z - a >= words:
                yield np.unique(runs[a:z - words + 1])
            else:
                yield runs_of(hashes[a:z], z - a) if z > a else np.zeros(0, np.uint64)


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit key that equal sets share."""
    return int(mixed(shingles * np.uint64(3) + np.uint64(len(shingles))).sum().astype(np.int64))


def n_classes(n: int) -> int:
    """A power of two, so that counts for fewer classes are sums of those for more."""
    return max(LEAST_CLASSES, 1 << max(0, int(n).bit_length() - 2))


def sketch(shingles: np.ndarray) -> bytes:
    """How many shingles are in each class; two sets differ by at least as much as their counts."""
    n = n_classes(len(shingles))
    counts = np.bincount((shingles >> np.uint64(7)) % np.uint64(n), minlength=n)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def window_size(n: int, percent: int) -> int:
    return n - (percent * n + 99) // 100 + 1


def _describe(words: int):
    """Rows for documents (id, key, n_shingles, sketch), then for shingles repeated in the batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), words))
            keys = [set_key(s) if len(s) else None for s in sets]
            once = dict(zip(keys, sets))
            once.pop(None, None)
            found, times = np.unique(np.concatenate([*once.values(), np.zeros(0, np.uint64)]),
                                     return_counts=True)
            found, times = found[times > 1].view(np.int64), times[times > 1]
            some, none = len(sets), len(found)
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([batch.column("id"), pa.nulls(none, batch.column("id").type)]),
                pa.array(keys + [None] * none, pa.int64()),
                pa.array([len(s) for s in sets] + [None] * none, pa.int64()),
                pa.array([sketch(s) for s in sets] + [None] * none, pa.binary()),
                pa.array(np.concatenate([np.zeros(some, np.int64), found]),
                         mask=np.arange(some + none) < some),
                pa.array(np.concatenate([np.zeros(some, np.int64), times]))],
                ["id", "key", "n_shingles", "sketch", "shingle", "times"])
    return run


def _windows(words: int, percent: int, common: np.ndarray):
    """(shingle, key) for the pivots whose regions a document is replicated to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivots, keys = [], {}
            for shingles in shingle_sets(batch.column("text"), words):
                key = set_key(shingles)
                if len(shingles) and key not in keys:
                    at = np.searchsorted(common, shingles)
                    rare = common[np.minimum(at, len(common) - 1)] != shingles if len(common) else at == at
                    ordered = np.concatenate([shingles[rare], shingles[~rare]])
                    pivots.append(ordered[:window_size(len(shingles), percent)])
                    keys[key] = len(pivots[-1])
            if keys:
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(pivots).view(np.int64)),
                    pa.array(np.repeat(np.array([*keys], np.int64), [*keys.values()]))], ["pivot", "key"])
    return run


def similar_in_region(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its component under exact similarity."""
    n = len(sets)
    size = np.array([len(s) for s in sets])
    if n == 2:
        shared = np.full((2, 2), len(np.intersect1d(*sets, assume_unique=True)))
    else:
        owner = np.repeat(np.arange(n), size)
        found, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        number = np.cumsum(times > 1) - 1
        kept = times[column] > 1
        owner, column = owner[kept], number[column[kept]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        shared = np.zeros((n, n), np.float32)
        for low in range(0, int(number[-1]) + 1 if len(found) else 0, 4096):
            a, z = np.searchsorted(column, [low, low + 4096])
            held = np.zeros((n, int(column[z - 1]) - low + 1 if z > a else 0), np.float32)
            held[owner[a:z], column[a:z] - low] = 1
            shared += held @ held.T
    shared = shared.astype(np.int64)
    linked = 100 * shared >= percent * (size[:, None] + size[None, :] - shared)
    root = np.full(n, -1)
    for start in range(n):
        reached = [start] if root[start] < 0 else []
        root[reached] = start
        while reached:
            new = np.flatnonzero(linked[reached.pop()] & (root < 0))
            root[new] = start
            reached.extend(new.tolist())
    return root


def _regions(rows: pd.DataFrame) -> Iterator[np.ndarray]:
    """The row numbers of each region, or pair of its blocks, that has two members."""
    order = np.lexsort([rows[c] for c in ("high", "low", "region")])
    place = rows[["region", "low", "high"]].to_numpy()[order]
    cuts = np.flatnonzero((place[1:] != place[:-1]).any(axis=1)) + 1
    return (part for part in np.split(order, cuts) if len(part) > 1)


def _near(percent: int):
    """Keep the members of a region whose sizes and counts allow a link with another member."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        size = rows["n_shingles"].to_numpy()
        counts = [np.frombuffer(s, np.uint8).astype(np.int32) for s in rows["sketch"]]
        kept = np.zeros(len(rows), bool)
        for part in _regions(rows):
            part = part[np.argsort(size[part], kind="stable")]
            # A larger text has as many classes or more, whose counts fold into those of the smaller.
            folded, level = {}, 0
            for k, i in enumerate(part[:-1]):
                most = np.searchsorted(100 * size[part], 10_000 * size[i] // percent, "right")
                if most <= k + 1:
                    continue
                if level != len(counts[i]):
                    level, folded = len(counts[i]), {}
                for j in part[k:most]:
                    if j not in folded:
                        folded[j] = counts[j].reshape(-1, level).sum(axis=0)
                rest = part[k + 1:most]
                differ = np.abs(np.stack([folded[j] for j in rest]) - folded[i]).sum(axis=1)
                # At similarity s, two sets differ in at most (1 - s) / (1 + s) of their summed sizes.
                near = rest[(100 + percent) * differ <= (100 - percent) * (size[rest] + size[i])]
                kept[near] = True
                kept[i] |= len(near) > 0
        return rows.loc[kept, ["region", "low", "high", "key"]]
    return run


def _join_regions(words: int, percent: int):
    """The links (a, b) that span each component of each region."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sets = list(shingle_sets(pa.array(rows["text"], pa.string()), words))
        keys = rows["key"].to_numpy()
        # A repeated id can bring a text that is not the one looked for.
        own = np.array([len(s) > 0 and set_key(s) == k for k, s in zip(keys, sets)])
        links = [np.zeros((0, 2), np.int64)]
        for part in _regions(rows):
            part = part[own[part]]
            part = part[np.unique(keys[part], return_index=True)[1]]
            if len(part) > 1:
                root = similar_in_region([sets[i] for i in part], percent)
                links.append(np.stack([keys[part], keys[part[root]]], axis=1))
        found = np.concatenate(links)
        return pd.DataFrame(found[found[:, 0] != found[:, 1]], columns=["a", "b"])
    return run


def similar_texts(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row (id, key, n_shingles, component) for every row of ``docs`` (id, text).

    Two texts link when their shingle sets have a Jaccard similarity of at
    least ``percent`` / 100.  ``component`` is the same for all that links
    connect, whatever their ids; it is null for texts without words.
    """
    docs = docs.select("id", F.coalesce("text", F.lit("")).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    described = saved(docs.mapInArrow(_describe(words), f"id {kind}, key long, n_shingles long, sketch binary, "
                                                        "shingle long, times long"), "sets")
    rows = described.where("shingle is null").select("id", "key", "n_shingles")
    frequent = (described.where("shingle is not null").groupBy("shingle").agg(F.sum("times").alias("times"))
                .where("times > 8").orderBy(F.desc("times"), "shingle").limit(COMMON_SHINGLES)
                .select("shingle").toArrow())
    common = np.sort(frequent.column(0).to_numpy().astype(np.int64).view(np.uint64))

    pivot = Window.partitionBy("pivot")
    members = saved(docs.mapInArrow(_windows(words, percent, common), "pivot long, key long")
                    .select("key", F.min("key").over(pivot).alias("region"), F.max("key").over(pivot).alias("last"))
                    .where("region < last").select("region", "key").distinct(), "members")
    n_blocks = F.when(F.col("count") <= REGION_DOCUMENTS, 1).otherwise(F.ceil(2 * F.col("count") / REGION_DOCUMENTS))
    sizes = members.groupBy("region").count().select("region", "count", n_blocks.cast("int").alias("blocks"))
    # Each member goes to as many pairs of blocks as its region has blocks.
    copies = sizes.agg(F.sum(F.col("count") * F.col("blocks"))).first()[0] or 0
    block = F.pmod(F.xxhash64("key"), "blocks").cast("int")
    bins = F.pmod(F.xxhash64("region", "low", "high"), F.lit(copies // BIN_DOCUMENTS + 1)).alias("bin")
    texts = (described.where("key is not null").groupBy("key")
             .agg(F.min(F.struct("id", "n_shingles", "sketch")).alias("one")))
    near = (members.join(sizes, "region")
            .select("region", "key", block.alias("own"),
                    F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
            .select("region", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
            .join(texts.select("key", "one.n_shingles", "one.sketch"), "key")
            .groupBy(bins).applyInPandas(_near(percent), "region long, low int, high int, key long"))
    wanted = (near.groupBy("key").agg(F.collect_list(F.struct("region", "low", "high")).alias("places"))
              .join(texts.select("key", F.col("one.id").alias("wanted")), "key"))
    links = (docs.join(wanted, F.col("id").eqNullSafe(F.col("wanted")))
             .select("key", "text", F.explode("places").alias("place")).select("key", "text", "place.*")
             .groupBy(bins).applyInPandas(_join_regions(words, percent), "a long, b long"))
    return (rows.join(components(links).withColumnRenamed("node", "key"), "key", "left")
            .select("id", "key", "n_shingles", F.coalesce("component", "key").alias("component")))


def jaccard_join_from(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its set of 4-word shingles and the smallest id that links of 85 % reach."""
    found = similar_texts(table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text"), 4, 85)
    least = (found.where("component is not null").groupBy("component")
             .agg(F.min("id").alias("least")))
    return (found.join(least, "component", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("least", "id").alias("component_id")))


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document, that of the smallest ``doc_id``, for each group of linked texts.

    Rows with equal ids are one document, which stays or goes as a whole.
    Texts without words are no copies of each other.
    """
    found = similar_texts(docs.select(F.col("doc_id").alias("id"), "text"), words, percent).select(
        F.struct("id").alias("id"), "component")
    least = found.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    copies = found.join(least, "component").where("id > least").select("id.id").distinct()
    return docs.join(copies, F.col("doc_id").eqNullSafe(F.col("id")), "left_anti")
