"""Find benchmark items inside documents by a prefix-filtered containment join.

A window is ``WINDOW_WORDS`` consecutive words of an item, or all words of a
shorter one.  A document that contains a window contains each of its words, so
the join needs one word of each window as its prefix: the one that is rarest
over all documents.  Where a document has that word, the word's place in the
window says where the window would have to start.  Starts outside the document
are dropped, and the rest are verified word by word.

Windows are searched in blocks of at most ``BLOCK_WINDOWS``, which every
executor holds in memory; a benchmark with more takes further passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.columns import table
from cartwise.llm.storage import saved
from cartwise.llm.text_blocks import FOLDED, Block, blocks, mixed

WINDOW_WORDS = 10
BLOCK_WINDOWS = 1 << 18
GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the letter and digit words, and each text's first word; A-Z count as a-z."""
    start, end, first = block.words(GAP)
    return mixed(block.hashes(block.sums(FOLDED), start, end)), first


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """(item, words): the distinct windows of each item (id, text), words as hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column("item").to_pylist(), []
            for block in blocks(batch.column("text")):
                words, first = word_hashes(block)
                for k, (a, z) in enumerate(zip(first[:-1], first[1:])):
                    found += [(ids[block.first + k], words[i:min(i + size, z)].view(np.int64).tolist())
                              for i in range(a, max(a + 1, z - size + 1)) if z > a]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.list_(pa.int64()))], ["item", "words"])

    return (items.select(F.col("id").cast("string").alias("item"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(run, "item string, words array<long>")
            .groupBy("words").agg(F.collect_set("item").alias("items")))


class Member:
    """Which hashes belong to a sorted set, with a table that settles most of them."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.seen = np.zeros(1 << 20, bool)
        self.seen[values & np.uint64((1 << 20) - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the hashes hold a value of the set, and which value it is."""
        at = np.flatnonzero(self.seen[hashes & np.uint64((1 << 20) - 1)])
        which = np.minimum(np.searchsorted(self.values, hashes[at]), max(0, len(self.values) - 1))
        same = self.values[which] == hashes[at] if len(self.values) else np.zeros(len(at), bool)
        return at[same], which[same]


def _count_words(vocabulary: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        member, total = Member(vocabulary), np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for block in blocks(batch.column("text")):
                total += np.bincount(member.find(word_hashes(block)[0])[1], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary[total > 0].view(np.int64)),
                                          pa.array(total[total > 0])], ["word", "n"])
    return run


def _search(windows: np.ndarray, sizes: np.ndarray, prefix: np.ndarray, items: list[list[str]]):
    """Add the hit words and the items of one block of windows to every document."""
    order = np.argsort(windows[np.arange(len(windows)), prefix], kind="stable")
    windows, sizes, prefix = windows[order], sizes[order], prefix[order]
    items = [items[i] for i in order]
    words, from_, many = np.unique(windows[np.arange(len(windows)), prefix], return_index=True, return_counts=True)

    def hits(block: Block, member: Member) -> Iterator[tuple[np.ndarray, list[str]]]:
        hashes, first = word_hashes(block)
        at, which = member.find(hashes)
        window = np.repeat(from_[which] + many[which] - np.cumsum(many[which]), many[which]) \
            + np.arange(many[which].sum())
        at = np.repeat(at, many[which])
        text = np.searchsorted(first, at, "right") - 1
        begin = at - prefix[window]
        fits = (begin >= first[text]) & (begin + sizes[window] <= first[text + 1])
        begin, window, text = begin[fits], window[fits], text[fits]
        for k in range(windows.shape[1]):
            same = (k >= sizes[window]) | (hashes[np.minimum(begin + k, len(hashes) - 1)] == windows[window, k])
            begin, window, text = begin[same], window[same], text[same]
        for k in range(len(block)):
            own = text == k if len(text) else np.zeros(0, bool)
            if own.any():
                spans = [np.arange(b, b + n) for b, n in zip(begin[own] - first[k], sizes[window[own]])]
                yield np.unique(np.concatenate(spans)), sorted({i for w in set(window[own].tolist()) for i in items[w]})
            else:
                yield np.zeros(0, np.int64), []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        member = Member(words)
        for batch in batches:
            found = [h for block in blocks(batch.column("row").field("text")) for h in hits(block, member)]
            old = [batch.column(c).to_pylist() for c in ("hit", "items")]
            yield pa.RecordBatch.from_arrays([
                batch.column("row"),
                pa.array([np.union1d(a, h).astype(np.int64) if a else h for a, (h, _) in zip(old[0], found)],
                         pa.list_(pa.int64())),
                pa.array([sorted({*a, *i}) for a, (_, i) in zip(old[1], found)], pa.list_(pa.string()))],
                ["row", "hit", "items"])
    return run


def find_items(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` as (row, hit, items), given benchmark ``items`` (id, text).

    ``hit`` lists the places of the document's words inside any occurring
    window, ``items`` the ids whose windows occur, as sorted strings.  Texts
    without words and nulls hit nothing; items with equal ids are one item, and
    one without an id is searched but not listed.
    """
    windows = saved(item_windows(items, size), "windows")
    number = F.pmod(F.xxhash64("words"), F.lit(-(-windows.count() // BLOCK_WINDOWS) or 1))
    found = docs.select(F.struct("*").alias("row"), F.array().cast("array<long>").alias("hit"),
                        F.array().cast("array<string>").alias("items"))
    schema = found.schema
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    n_blocks = -(-windows.count() // BLOCK_WINDOWS)
    for k in range(n_blocks):
        part = windows.where(number == k).toArrow()
        listed = part.column("words").to_pylist()
        sizes = np.array([len(w) for w in listed])
        grid = np.array([w + [0] * (size - len(w)) for w in listed], np.int64).view(np.uint64)
        vocabulary = np.unique(grid[np.arange(size) < sizes[:, None]])
        counts = (texts.mapInArrow(_count_words(vocabulary), "word long, n long")
                  .groupBy("word").agg(F.sum("n").alias("n")).toArrow())
        times = np.zeros(len(vocabulary), np.int64)
        times[np.searchsorted(vocabulary, counts.column("word").to_numpy().view(np.uint64))] = counts.column("n").to_numpy()
        rarity = np.where(np.arange(size) < sizes[:, None],
                          times[np.minimum(np.searchsorted(vocabulary, grid), len(vocabulary) - 1)], np.iinfo(np.int64).max)
        found = found.mapInArrow(_search(grid, sizes, rarity.argmin(axis=1), part.column("items").to_pylist()), schema)
        if k + 1 < n_blocks:
            found = saved(found, "decontaminate")
    return found


def decontamination_from(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those that benchmark windows cover, and the items they come from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    items = table(spark, folder, "benchmark").select(F.col("item_id").alias("id"), "text")
    return find_items(docs, items).select(
        "row.doc_id", count_words(F.col("row.text")).alias("n_words"), F.size("hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"))


def count_words(text) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")), F.lit(0)).cast("long")
