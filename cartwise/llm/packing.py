"""Pack documents into as few token sequences as possible, by bin completion.

Only a document's length matters for where it goes, and there are at most
``capacity`` different lengths.  The search therefore runs on the count of
documents of each length: it fills a sequence around the longest document
left, uses that filling as often as the counts allow, and goes on.  Spark
counts the lengths, numbers the documents of each length, and looks up their
places, so the search costs the same for any number of documents.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.columns import table
from cartwise.llm.storage import saved

CAPACITY = 1024
END = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_STEPS = 500  # fillings that the search tries after its first plan before it takes the best one
MOST_TRIES = 2_000  # lengths tried for one sequence before it takes the best fit
ROWS_IN_BUCKET = 20_000
KEPT_CHUNKS = 1 << 19


class Encoder(dict):
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    The split pattern always starts a token at a single space between two
    other characters, so the chunks between such spaces encode on their own and
    frequent ones are looked up.
    """
    EDGE = re.compile(r"(?<=\S) (?=\S)")
    RUN = re.compile(r"\s\s|\A\s|\s\Z")

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.encode = tiktoken.Encoding("chunks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, chunk: str) -> bytes:
        ids = array("I", self.encode(" " + chunk)).tobytes()
        if len(chunk) <= 32:
            if len(self) >= KEPT_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        chunks = self.EDGE.split(text) if self.RUN.search(text) else text.split(" ")
        return array("I", self.encode(chunks[0])).tobytes() + b"".join(map(self.__getitem__, chunks[1:]))


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def cut_documents(docs: DataFrame, ranks: dict[bytes, int], capacity: int = CAPACITY,
                  with_ids: bool = True) -> DataFrame:
    """``docs`` (id, text) as pieces (id, piece, start, length, ids_crc32[, ids]).

    Every document ends with the token ``END``; a null text is empty.  Only a
    document of more than ``capacity`` tokens is cut, and what is left over
    becomes its first piece.  ``ids`` are little-endian unsigned 32-bit integers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    end = array("I", [END]).tobytes()
    fields = ["piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(shared.value)
        for batch in batches:
            rows, owner = [], []
            for k, text in enumerate(batch.column("text")):
                ids = encode(text.as_py() or "") + end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n, capacity), n]
                for piece, (a, z) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[4 * a:4 * z]
                    rows.append((piece, a, z - a, crc32(part), part)[:len(fields)])
                    owner.append(k)
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)] or [pa.array([], t) for t in kinds[:len(fields)]]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(owner, pa.int64())), *columns],
                                             ["id", *fields])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(
        run, f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


def fillings(left: list[int], room: int) -> Iterator[tuple[int, ...]]:
    """Undominated ways to fill ``room`` with the lengths left, least waste first.

    A filling is dominated if one of its lengths, or a pair of them, could give
    way to a longer length that is left and still fits.  After ``MOST_TRIES``
    the last one returned is the best fit: always the longest that still fits.
    """
    tries = 0
    usable = [n for n in range(min(room, len(left) - 1), 0, -1) if left[n]]
    sums = 1
    for n in usable:  # sums that the lengths left can reach, each as often as it is there
        many, step = min(left[n], room // n), 1
        while many:
            sums |= sums << n * min(step, many)
            many, step = many - min(step, many), 2 * step
        sums &= (2 << room) - 1

    def exact(target: int, most: int) -> Iterator[tuple[int, ...]]:
        nonlocal tries
        if not target:
            yield ()
            return
        for n in range(min(target, most), 0, -1):
            if left[n] and sums >> (target - n) & 1:
                tries += 1
                if tries > MOST_TRIES:
                    return
                left[n] -= 1
                for rest in exact(target - n, n):
                    left[n] += 1
                    yield n, *rest
                    left[n] -= 1
                left[n] += 1

    for waste in range(room + 1):
        if sums >> (room - waste) & 1:
            for filling in exact(room - waste, room - waste):
                used = Counter(filling)
                spare = lambda n: n < len(left) and left[n] > used[n]
                single = any(spare(n) for x in used for n in range(x + 1, x + waste + 1))
                pair = any(spare(n) for i, x in enumerate(filling[:8]) for y in filling[i + 1:8]
                           for n in range(x + y, x + y + waste + 1))
                if not single and not pair:
                    yield filling
        if tries > MOST_TRIES:
            fit = []
            for n in usable:
                k = min(left[n], room // n)
                fit += [n] * k
                room -= n * k
            yield tuple(fit)
            return


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY,
                   most_steps: int = MOST_STEPS) -> list[tuple[int, tuple[int, ...]]]:
    """(times, lengths) of the sequences that hold ``counts`` documents of each length.

    The first plan always takes the filling with the least waste, which is the
    best fit.  The search then backs up and tries other fillings wherever the
    waste so far still allows one sequence less, until the plan meets the
    lower bound, nothing is left to try, or ``most_steps`` more fillings are used.
    """
    left = [0] * (capacity + 1)
    for length, n in counts.items():
        left[length] = n
    total = sum(length * n for length, n in counts.items())
    bound = -(-total // capacity)
    best, best_size = [], None
    chosen: list[tuple[int, tuple[int, ...]]] = []
    open_: list[tuple[int, Iterator]] = []
    waste = size = steps = 0

    def around() -> tuple[int, Iterator]:
        longest = max((n for n in range(1, capacity + 1) if left[n]), default=0)
        if not longest:
            return 0, iter(())
        left[longest] -= 1
        options = fillings(list(left), capacity - longest)
        left[longest] += 1
        return longest, options

    open_.append(around())
    while open_:
        longest, options = open_[-1]
        if not longest and (best_size is None or size < best_size):
            best, best_size = list(chosen), size
            if best_size <= bound:
                break
        filling = next(options, None) if best_size is None or steps < most_steps else None
        if filling is not None:
            steps += best_size is not None
            lengths = (longest, *filling)
            more = capacity - sum(lengths)
            if best_size is None or waste + more <= (best_size - 1) * capacity - total:
                used = Counter(lengths)
                times = min(left[n] // k for n, k in used.items())
                if best_size is not None:  # the waste that is allowed may end before the documents do
                    times = min(times, ((best_size - 1) * capacity - total - waste) // more) if more else times
                for n, k in used.items():
                    left[n] -= k * times
                chosen.append((times, lengths))
                waste, size = waste + more * times, size + times
                open_.append(around())
                continue
        if filling is None or waste > (best_size - 1) * capacity - total or capacity - longest - sum(filling) > (
                (best_size - 1) * capacity - total - waste):  # later fillings waste at least as much
            open_.pop()
            if chosen and open_:
                times, lengths = chosen.pop()
                for n, k in Counter(lengths).items():
                    left[n] += k * times
                waste, size = waste - times * (capacity - sum(lengths)), size - times
    return best


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; needs a column ``length`` of 1 to ``capacity``."""
    spark = pieces.sparkSession
    keys = [c for c in pieces.columns if c != "ids"]
    lengths = {r.length: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    starts, sequences, offsets = [], [], []
    ranks: Counter = Counter()
    sequence = 0
    for times, together in plan_sequences(lengths, capacity):
        offset = 0
        for length in together:
            starts.append(length << 48 | ranks[length])
            sequences.append(sequence)
            offsets.append(offset)
            ranks[length] += times
            offset += length
        sequence += times
    order = np.argsort(np.array(starts, np.int64))
    slots = spark.sparkContext.broadcast([np.array(a, np.int64)[order] for a in (starts, sequences, offsets)])

    total = sum(lengths.values())
    spread = pieces.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(total // ROWS_IN_BUCKET + 1)))
    before = (spread.groupBy("length", "bucket").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n"))
              .drop("n"))
    ranked = (spread.withColumn("rank", F.row_number().over(Window.partitionBy("length", "bucket").orderBy(*keys)) - 1)
              .join(before, ["length", "bucket"]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, sequences, offsets = slots.value
        for batch in batches:
            at = batch.column("at").to_numpy()
            slot = np.searchsorted(starts, at, "right") - 1
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sequences[slot] + at - starts[slot]),
                                              pa.array(offsets[slot])], ["row", "sequence_id", "offset"])

    rows = ranked.select(F.struct(*pieces.columns).alias("row"),
                         (F.shiftleft(F.col("length").cast("long"), 48) + F.col("before") + F.col("rank")).alias("at"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(place, f"row {kind}, sequence_id long, offset long").select("row.*", "sequence_id", "offset")


def packed_documents(docs: DataFrame, tokenizers: str | None = None, capacity: int = CAPACITY,
                     with_ids: bool = False) -> DataFrame:
    """The pieces of ``docs`` (id, text) with their places in the packed sequences.

    ``tokenizers`` is the folder of the vocabulary file, by default the one
    that the environment variable TOKENIZER_DIR names.
    """
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))
    return pack(saved(cut_documents(docs, ranks, capacity, with_ids), "pieces"), capacity)


def token_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the tokens of every sequence, from packed pieces with ids."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part)).alias("ids"))


def packing_from(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document and its place in a sequence of 1,024 tokens."""
    docs = table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return packed_documents(docs).select(F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32",
                                         "sequence_id", "offset")
