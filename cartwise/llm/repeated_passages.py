"""Remove passages that start earlier in the corpus, byte by byte and exactly.

A byte goes if some string of ``LENGTH`` bytes covers it and also starts
earlier.  Sorting all suffixes of a corpus would move every byte many times, so
suffixes are sorted only where it can matter:

1. Every string of ``LENGTH`` bytes has an anchor, its smallest hash of
   ``ANCHOR`` bytes; equal strings have equal anchors in the same place.
   Neighbouring strings share their anchor, so a text has few of them.
2. Stretches around equal anchors that are equal as a whole need no sort: all
   but the first go.  Anchors that occur once are dropped.
3. The stretches that differ somewhere go to a suffix sort, a mergesort whose
   comparisons find the common prefix of two suffixes by binary search over
   prefix hashes.  Neighbours that seem equal are verified byte by byte.
4. At the edges of a passage that much of the corpus shares, very many stretches
   have one anchor and differ.  Such a group is narrowed first: stretches are
   halved around the anchor, halves that are equal as a whole are settled as in
   step 2, and halves whose common core no other has are done.  Only the halves
   that hold the difference go on, until their groups are small enough to sort.

Texts cross the network compressed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.columns import table
from cartwise.llm.storage import saved
from cartwise.llm.text_blocks import Block, blocks, mixed

LENGTH = 100
ANCHOR = 40
STRETCHES_IN_BIN = 8_000
STRETCHES_OF_ANCHOR = 2_000  # that are sorted together; larger groups are narrowed first
ROWS_AT_ONCE = 50_000
PLACE_BITS = np.uint64((1 << 28) - 1)


def stretches(block: Block) -> tuple[np.ndarray, ...]:
    """Longest runs of starts with one anchor: text, first start, further starts, anchor's place and hash, and the run's hash."""
    n, sums = len(block.data), block.sums()
    if n < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    at = np.arange(n - ANCHOR + 1)
    grams = mixed(block.hashes(sums, at, at + ANCHOR))
    least, width = (grams & ~PLACE_BITS) | at.astype(np.uint64), 1
    window = LENGTH - ANCHOR + 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[:width - window], least[window - width:])
    anchor = (least & PLACE_BITS).astype(np.int64)

    size = np.maximum(np.diff(block.bounds) - LENGTH + 1, 0)
    text = np.repeat(np.arange(len(block)), size)
    start = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size) + block.bounds[text]
    anchor = anchor[start]
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])[:len(text)])
    more = np.diff(np.concatenate([first, [len(text)]])) - 1
    begin, anchor = start[first], anchor[first]
    whole = mixed(block.hashes(sums, begin, begin + more + LENGTH) + ((anchor - begin) * 128 + more).astype(np.uint64))
    return text[first], begin - block.bounds[text[first]], more, anchor - begin, grams[anchor], whole


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            text, start, more, lead, anchor, whole = stretches(block)
            rows = pa.array(text + block.first)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("version").take(rows), pa.array(start),
                 pa.array(more.astype(np.int32)), pa.array(lead.astype(np.int32)),
                 pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))],
                ["id", "version", "start", "more", "lead", "anchor", "whole"])


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    press = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        texts = [press((t.as_py() or "").encode()) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("version"), pa.array(texts, pa.binary())],
                                         ["id", "version", "packed"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of every stretch that needs sorting."""
    kinds = {"anchor": pa.int64(), "hot": pa.bool_(), "start": pa.int64(), "lead": pa.int32(), "bytes": pa.binary()}
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        rows, out = [], []
        for k, (packed, wanted) in enumerate(zip(batch.column("packed"), batch.column("wanted"))):
            text = unpack(packed.as_py())
            out += [(w["anchor"], w["hot"], w["start"], w["lead"], text[w["start"]:w["start"] + w["more"] + LENGTH])
                    for w in wanted.as_py()]
            rows += [k] * (len(out) - len(rows))
            if len(rows) >= ROWS_AT_ONCE or k == len(batch.column("packed")) - 1:
                rows = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(rows), batch.column("version").take(rows),
                     *[pa.array([o[i] for o in out], t) for i, t in enumerate(kinds.values())]], ["id", "version", *kinds])
                rows, out = [], []


def _narrow(cut: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """Large groups of differing stretches as (small groups left to sort, runs of starts that are repeats).

    Starts are counted from the first that can have the anchor, so that halves
    of different stretches cover the same starts.  The core of a half is
    what all its strings share; halves with different cores have no equal strings.
    """
    part = lambda begin, end: F.unhex(F.md5(F.expr(f"substring(bytes, {begin} - low + 1, {end} - {begin})")))
    size = 1 << (LENGTH - ANCHOR).bit_length()
    rows = cut.withColumn("low", F.lit(LENGTH - ANCHOR) - F.col("lead"))
    small, gone = [], []
    while True:
        cells = F.sequence(F.floor(F.col("low") / size), F.floor((F.col("low") + F.length("bytes") - LENGTH) / size))
        halves = (rows.withColumn("cell", F.explode(cells)).withColumn("cell", F.col("cell") * size)
                  .withColumn("from", F.greatest("low", "cell"))
                  .withColumn("to", F.least(F.col("low") + F.length("bytes") - LENGTH, F.col("cell") + size - 1))
                  .withColumn("core", part(f"(cell + {size - 1})", f"(cell + {LENGTH})"))
                  .withColumn("whole", F.struct("from", "to", part("from", f"(to + {LENGTH})").alias("digest")))
                  .withColumn("bytes", F.expr(f"substring(bytes, from - low + 1, to - from + {LENGTH})"))
                  .withColumn("start", F.col("start") + F.col("from") - F.col("low")))
        group, place = ["anchor", "cell", "core"], F.struct("id", "version", "start")
        same, alike = Window.partitionBy(*group, "whole"), Window.partitionBy(*group)
        halves = saved(halves.select("id", "version", "start", "anchor", "cell", "core", "whole", "bytes", F.col("from").alias("low"),
                                     (place > F.min(place).over(same)).alias("repeated"),
                                     (F.min("whole").over(alike) < F.max("whole").over(alike)).alias("mixed")), "halves")
        gone.append(halves.where("repeated").select("id", "version", "start", (F.length("bytes") - LENGTH).alias("more")))
        left = halves.where("mixed and not repeated").withColumn("n", F.count("*").over(alike))
        # Groups of a narrowed anchor are told apart by their core.
        ready = F.col("n") <= STRETCHES_OF_ANCHOR
        small.append(left.where(ready).select("id", "version", F.xxhash64(*group).alias("anchor"), "start",
                                              (F.lit(LENGTH - ANCHOR) - F.col("low")).cast("int").alias("lead"), "bytes"))
        rows = left.where(~ready).select("id", "version", "start", "anchor", "bytes", "low")
        if size == 1 or rows.isEmpty():
            return small, gone
        size //= 2


class Suffixes:
    """Suffixes of one block of bytes, compared in their first ``LENGTH`` bytes."""

    def __init__(self, data: np.ndarray):
        self.block = Block(0, data, np.array([0, len(data)]))
        self.sums = self.block.sums()

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of each pair, by binary search over prefix hashes."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), LENGTH)
        for _ in range(LENGTH.bit_length()):
            middle = (low + high + 1) // 2
            same = self.block.hashes(self.sums, a, a + middle) == self.block.hashes(self.sums, b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        n = self.common(a, b)
        differ = np.minimum(n, LENGTH - 1)
        return np.where(n == LENGTH, or_equal, self.block.data[a + differ] < self.block.data[b + differ])

    def sort(self, start: np.ndarray, group: np.ndarray) -> np.ndarray:
        """The order of the suffixes by group, then by their bytes: a mergesort of all groups at once."""
        order = np.argsort(group, kind="stable")
        sorted_ = group[order]
        cuts = np.flatnonzero(np.concatenate([[True], sorted_[1:] != sorted_[:-1]]))
        size = np.diff(np.concatenate([cuts, [len(order)]]))
        from_, size = np.repeat(cuts, size), np.repeat(size, size)
        place, width = np.arange(len(order)) - from_, 1
        while width < size.max(initial=0):
            run = place // width
            other = (run ^ 1) * width
            move = np.flatnonzero(other < size)
            begin = from_[move] + other[move]
            low, high = np.zeros(len(move), np.int64), np.minimum(width, size[move] - other[move])
            mine, right = start[order[move]], run[move] % 2 == 1
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                less = self.before(start[order[begin[open_] + middle]], mine[open_], right[open_])
                low[open_] = np.where(less, middle + 1, low[open_])
                high[open_] = np.where(less, high[open_], middle)
            to = from_[move] + (run[move] & ~1) * width + place[move] % width + low
            merged = order.copy()
            merged[to] = order[move]
            order, width = merged, 2 * width
        return order

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the pairs are equal; equal hashes are verified byte by byte."""
        same = self.common(a, b) == LENGTH
        for at in range(0, len(a), 1 << 13):
            part = np.flatnonzero(same[at:at + (1 << 13)]) + at
            reach = np.arange(LENGTH)
            same[part] = (self.block.data[a[part, None] + reach] == self.block.data[b[part, None] + reach]).all(axis=1)
        return same


def _sort_stretches(rows: pa.Table) -> pa.Table:
    """Runs of starts (id, version, start, more) whose strings start earlier in another stretch of the anchor."""
    rows = rows.take(pc.sort_indices(rows, [(c, "ascending") for c in ("id", "version", "start")], null_placement="at_start"))
    rows = rows.combine_chunks()
    texts = rows.column("bytes").to_pylist()
    data = np.frombuffer(b"".join(texts), np.uint8)
    many = np.array([len(t) for t in texts]) - LENGTH + 1
    offset = np.cumsum(many + LENGTH - 1) - many - LENGTH + 1
    owner = np.repeat(np.arange(len(texts)), many)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
    start = offset[owner] + step
    anchors = np.unique(rows.column("anchor").to_numpy(), return_inverse=True)[1]
    group = anchors[owner] * (4 * LENGTH) + step - rows.column("lead").to_numpy()[owner] + 2 * LENGTH

    suffixes = Suffixes(data)
    order = suffixes.sort(start, group)
    new = np.ones(len(order), bool)
    near = np.flatnonzero(group[order[1:]] == group[order[:-1]])
    new[near + 1] = ~suffixes.equal(start[order[near]], start[order[near + 1]])
    kind = np.cumsum(new) - 1
    # Rows repeated with their ids stand at one place, which is not earlier than itself.
    places = rows.select(["id", "version", "start"])
    fresh = [True] + [a != b for a, b in zip(places.slice(1).to_pylist(), places.to_pylist())] if len(texts) else []
    place = np.cumsum(fresh)[owner[order]] if len(texts) else np.zeros(0, np.int64)
    earliest = np.minimum.reduceat(place, np.flatnonzero(new)) if len(order) else place
    gone = np.zeros(len(owner) + 1, bool)
    gone[order[place > earliest[kind]]] = True

    begins = np.flatnonzero(gone[:-1] & ~(np.concatenate([[False], gone[:-2]]) & (step > 0))) if len(owner) else np.zeros(0, int)
    last = np.flatnonzero(gone[:-1] & ~(gone[1:] & np.concatenate([step[1:] > 0, [False]]))) if len(owner) else begins
    chosen = pa.array(owner[begins])
    return pa.table([rows.column("id").take(chosen), rows.column("version").take(chosen),
                     pa.array(rows.column("start").to_numpy()[owner[begins]] + step[begins]),
                     pa.array((last - begins).astype(np.int32))], ["id", "version", "start", "more"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        out = []
        for packed, runs in zip(batch.column("packed"), batch.column("runs")):
            text = unpack(packed.as_py())
            kept, at, spans = [], 0, 0
            for start, end in sorted((r["start"], r["start"] + r["more"] + LENGTH) for r in runs.as_py() or ()):
                if start > at or not spans:
                    kept.append(text[at:start])
                    spans += 1
                at = max(at, end)
            kept = b"".join([*kept, text[at:]])
            out.append((len(text), len(text) - len(kept), spans, kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *[pa.array([o[i] for o in out], t) for i, t in enumerate((*[pa.int64()] * 3, pa.binary()))]],
            ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (id, text) as (id, n_bytes, n_removed, n_spans, kept).

    ``kept`` holds the remaining bytes.  Texts come in the order of their ids,
    a null id first; different texts with one id come in the order of their
    checksums, and equal rows are one text.  A null text is empty.
    """
    docs = docs.select("id", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("version"), "text")
    kind = docs.schema["id"].dataType.simpleString()
    same = Window.partitionBy("anchor", "whole")
    anchor = Window.partitionBy("anchor")
    place = F.struct("id", "version", "start")
    found = saved(
        docs.mapInArrow(_anchors, f"id {kind}, version long, start long, more int, lead int, anchor long, whole long")
        .select("*", F.min(place).over(same).alias("first"),
                (F.min("whole").over(anchor) < F.max("whole").over(anchor)).alias("mixed"),
                (F.count("*").over(anchor) > STRETCHES_OF_ANCHOR).alias("hot"))
        .withColumn("repeated", place > F.col("first")).where("mixed or repeated")
        .drop("first", "whole", "mixed"), "stretches")
    packed = docs.mapInArrow(_compress, f"id {kind}, version long, packed binary")
    key = ["id", "version"]
    unsure = found.where("not repeated")
    wanted = unsure.groupBy(*key).agg(F.collect_list(F.struct("anchor", "start", "lead", "more", "hot")).alias("wanted"))
    match = lambda other: packed["id"].eqNullSafe(other["id"]) & (packed["version"] == other["version"])
    cut = saved(packed.join(wanted, match(wanted)).select(packed["id"], packed["version"], "packed", "wanted")
                .mapInArrow(_cut, f"id {kind}, version long, anchor long, hot boolean, start long, lead int, bytes binary"), "cut")
    columns = [*key, "anchor", "start", "lead", "bytes"]
    small, gone = _narrow(cut.where("hot"))
    groups = saved(reduce(DataFrame.unionByName, small, cut.where("not hot").select(*columns)), "groups")
    sorted_ = (groups.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups.count() // STRETCHES_IN_BIN + 1)))
               .applyInArrow(_sort_stretches, f"id {kind}, version long, start long, more int"))
    runs = (reduce(DataFrame.unionByName, gone, found.where("repeated").select(*key, "start", "more").unionByName(sorted_))
            .groupBy(*key).agg(F.collect_list(F.struct("start", "more")).alias("runs")))
    return (packed.join(runs, match(runs), "left").select(packed["id"], "packed", "runs")
            .mapInArrow(_remove, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_passages_from(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, those removed and in how many spans, and the digest of the rest."""
    docs = table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return remove_repeats(docs).select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))
