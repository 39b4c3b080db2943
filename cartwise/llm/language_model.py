"""Log-bilinear language model, trained in numpy by noise-contrastive estimation.

The model predicts the class of each word from the classes of the two words
before it.  Every frequent word is a class; the other words share classes by
their last two bytes, which tell languages and word forms apart.  A second log-bilinear
step predicts the word inside a shared class from the class before it.  Every
word seen often enough has a vector there, so this vocabulary grows with the
corpus; all other words have their smoothed share of the training tokens.  The
whole is a normalised probability over all words, known or not.

Each task trains on its own documents from the same start, and the parameters
are averaged, weighted by tokens.  The second step needs only how often each word
follows each class, which Spark counts over all documents; every class is then
fitted on its own, with the expected noise in place of drawn noise.  For scoring, matrix products give the scores
of all classes after every pair of classes, and with them the normalisers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.columns import table
from cartwise.llm.decontaminate import Member
from cartwise.llm.storage import saved
from cartwise.llm.text_blocks import FOLDED, Block, blocks, mixed

OWN_CLASSES = 200  # of the most frequent tokens
CLASSES = 256
WIDTH = 16
NOISE = 64
BATCH = 1024
RATE = 0.1
LOOKUP_WORDS = 1 << 18  # whose counts every task holds, 16 bytes each; the others are joined
SEEN_FOR_VECTOR = 20  # training tokens of a word that gets a vector in the second step
STEPS = 40  # of the second step's fit
PRIOR = 4.0  # how strongly the second step's vectors are held near zero, in tokens
PAIRS_AT_ONCE = 1 << 22
END = np.uint64(1)  # the token that ends every text


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every text's tokens with its end: hashes, endings' classes, and each text's first token."""
    start, end, first = block.words()
    at = np.arange(len(start)) + block.text_of(first)
    first = first + np.arange(len(first))
    hashes = np.full(first[-1], END, np.uint64)
    hashes[at] = mixed(block.hashes(block.sums(FOLDED), start, end))
    endings = np.zeros(len(hashes), np.int64)
    last, before = FOLDED[block.data[end - 1]], FOLDED[block.data[np.maximum(end - 2, start)]]
    endings[at] = OWN_CLASSES + (mixed(last + before * np.uint64(3)) % np.uint64(CLASSES - OWN_CLASSES)).astype(np.int64)
    return hashes, endings, first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, ending, n) of a batch's tokens."""
    for batch in batches:
        found = [tokens(b)[:2] for b in blocks(batch.column("text"))]
        if found:
            words, endings = (np.concatenate(c) for c in zip(*found))
            words, at, n = np.unique(words, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(endings[at]), pa.array(n)],
                                             ["word", "ending", "n"])


class Classes:
    """The class of every token; ``own`` are the hashes that have one to themselves."""

    def __init__(self, own: np.ndarray):
        self.own = Member(np.sort(own))

    def of(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        classes = endings.copy()
        at, which = self.own.find(hashes)
        classes[at] = which
        return classes

    def contexts(self, hashes: np.ndarray, endings: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Rows of (second last class, last class, class); texts start after two ends."""
        classes = self.of(hashes, endings)
        end = int(self.of(np.array([END]), np.zeros(1, np.int64))[0])
        padded = np.concatenate([[end, end], classes])
        two_back = padded[:-2].copy()
        two_back[first[:-1]] = end
        return np.stack([two_back, padded[1:-1], classes], axis=1)


def start_parameters(shares: np.ndarray) -> np.ndarray:
    """Rows of the two context matrices, then the class vectors, each with a bias column."""
    start = np.random.default_rng(5).normal(0, 0.1, (3, CLASSES, WIDTH + 1)).astype(np.float32)
    start[:2, :, WIDTH] = 0
    start[2, :, WIDTH] = np.log(shares)
    return start


def train(parameters: np.ndarray, seen: np.ndarray, shares: np.ndarray, rng: np.random.Generator,
          past: np.ndarray) -> None:
    """One pass of noise-contrastive estimation over rows of ``Classes.contexts``, in place.

    ``past`` sums the squared gradients of all passes.
    """
    vectors, bias = parameters[2, :, :WIDTH], parameters[2, :, WIDTH]
    odds = np.log(NOISE * shares).astype(np.float32)
    one_hot = np.eye(CLASSES, dtype=np.float32)
    for at in range(0, len(seen), BATCH):
        older, last, word = seen[at:at + BATCH].T
        noise = rng.choice(CLASSES, NOISE, p=shares)
        query = parameters[0, older, :WIDTH] + parameters[1, last, :WIDTH]
        true = (query * vectors[word]).sum(axis=1) + bias[word] - odds[word]
        false = query @ vectors[noise].T + bias[noise] - odds[noise]
        up = 1 / (1 + np.exp(np.minimum(true, 30)))
        down = 1 / (1 + np.exp(-np.maximum(false, -30)))
        to_query = up[:, None] * vectors[word] - down @ vectors[noise]
        hot = one_hot[word]
        change = np.zeros_like(parameters)
        change[0, :, :WIDTH] = one_hot[older].T @ to_query
        change[1, :, :WIDTH] = one_hot[last].T @ to_query
        change[2, :, :WIDTH] = hot.T @ (up[:, None] * query)
        change[2, :, WIDTH] = up @ hot
        np.subtract.at(change[2], noise, np.column_stack([down.T @ query, down.sum(axis=0)]))
        # Each parameter steps by its own past gradients, as frequent classes get far larger ones.
        past += change**2
        parameters += RATE * change / np.sqrt(past + 1e-6)


def _train_part(own: np.ndarray, shares: np.ndarray, words: np.ndarray, first_places: np.ndarray):
    """(place, value, n) of a task's documents: the parameters that they give, and counts for the second step.

    A place below zero stands for one of ``words`` after a class: the word's first place less that class.
    """
    def counted(pairs: list[np.ndarray]) -> pa.RecordBatch:
        places, n = np.unique(np.concatenate(pairs), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(places), pa.array(np.zeros(len(n))), pa.array(n)], ["place", "value", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, parameters, n = Classes(own), start_parameters(shares), 0
        past = np.zeros_like(parameters)
        rng = np.random.default_rng(TaskContext.get().partitionId())
        member, pairs = Member(words), []
        for batch in batches:
            for block in blocks(batch.column("text")):
                found = tokens(block)
                seen = classes.contexts(*found)
                at, which = member.find(found[0])
                pairs.append(first_places[which] - seen[at, 1])
                if sum(map(len, pairs)) > PAIRS_AT_ONCE:
                    yield counted(pairs)
                    pairs = []
                train(parameters, rng.permutation(seen), shares, rng, past)
                n += len(seen)
        if n:
            yield counted(pairs)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(parameters.size)), pa.array(parameters.ravel().astype(float)),
                                              pa.array(np.full(parameters.size, n))], ["place", "value", "n"])
    return run


def fit_inside_class(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of a class's words and of the classes before, from how often each word follows each class.

    Noise-contrastive estimation with as much noise as data, drawn by the words'
    own shares: a product of vectors is the log odds by which a class before
    makes a word likelier than its share.
    """
    counts = counts.astype(np.float32)
    total = max(1.0, float(counts.sum()))
    noise = np.outer(counts.sum(axis=1) / total, counts.sum(axis=0)).astype(np.float32)
    rng = np.random.default_rng(7)
    word, last = (rng.normal(0, 0.1, (n, WIDTH)).astype(np.float32) for n in counts.shape)
    past = [np.full_like(word, 1e-6), np.full_like(last, 1e-6)]
    for _ in range(STEPS):
        to_word, to_last = -PRIOR * word, -PRIOR * last
        for at in range(0, len(word), 4096):  # bounds the memory of a large class
            part = slice(at, at + 4096)
            likely = 1 / (1 + np.exp(-np.clip(word[part] @ last.T, -30, 30)))
            error = counts[part] * (1 - likely) - noise[part] * likely
            to_word[part] += error @ last
            to_last += error.T @ word[part]
        for values, change, squares in ((word, to_word, past[0]), (last, to_last, past[1])):
            squares += change**2
            values += 2 * RATE * change / np.sqrt(squares)
    return word, last


def _fit_class(word_counts: np.ndarray):
    """(class, place, vector) of one class: its words, then as -1 - class each class before it.

    The last value of a class before is how far it moves the class's sum of scores.
    """
    def run(pairs: pa.Table) -> pa.Table:
        of, word, last, n = (pairs.column(c).to_numpy() for c in ("class", "word", "last", "n"))
        words, row = np.unique(word, return_inverse=True)
        counts = np.zeros((len(words), CLASSES), np.float32)
        counts[row, last] = n
        vectors, before = fit_inside_class(counts)
        moved = np.zeros(CLASSES)
        for at in range(0, len(words), 4096):
            part = slice(at, at + 4096)
            moved += (word_counts[words[part]] + 1) @ np.expm1((vectors[part] @ before.T).astype(float))
        rows = np.concatenate([np.column_stack([vectors, np.zeros(len(words))]), np.column_stack([before, moved])])
        return pa.table({"class": np.full(len(rows), of[0]), "place": np.concatenate([words, -1 - np.arange(CLASSES)]),
                         "vector": pa.array(list(rows))})
    return run


class InsideClasses:
    """The second step: vectors of the looked-up words, and of the classes before them for each class."""

    def __init__(self, fitted: pa.Table, n_words: int, room: np.ndarray):
        """``room`` is the sum of scores of each class without this step."""
        of, place = (fitted.column(c).to_numpy().astype(np.int64) for c in ("class", "place"))
        vectors = fitted.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, WIDTH + 1)
        self.words = np.zeros((n_words, WIDTH), np.float32)
        self.before = np.zeros((CLASSES, CLASSES, WIDTH), np.float32)
        sums = np.tile(room, (CLASSES, 1))
        known = place >= 0
        self.words[place[known]] = vectors[known, :WIDTH]
        self.before[-1 - place[~known], of[~known]] = vectors[~known, :WIDTH]
        sums[-1 - place[~known], of[~known]] += vectors[~known, WIDTH]
        self.log_sums = np.log10(sums)

    def log_odds(self, last: np.ndarray, word_class: np.ndarray, at: np.ndarray, which: np.ndarray) -> np.ndarray:
        """log10 of what the class before adds to each token; ``at`` tells where the words ``which`` stand."""
        found = -self.log_sums[last, word_class]
        found[at] += np.einsum("ij,ij->i", self.before[last[at], word_class[at]], self.words[which]) / np.log(10)
        return found


def score_tables(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log scores of each class after each older and each last class, and log normalisers by both."""
    older, last = (parameters[k, :, :WIDTH] @ parameters[2, :, :WIDTH].T for k in (0, 1))
    last = last + parameters[2, :, WIDTH]
    sums = np.empty((CLASSES, CLASSES))
    for k in range(CLASSES):
        together = older[k] + last
        top = together.max(axis=1)
        sums[k] = top + np.log(np.exp(together - top[:, None]).sum(axis=1))
    return np.stack([older, last]), sums


def _score(own, tables, sums, inside, known, counts):
    """Each row's sums over the tokens that a task knows, and the hashes of all others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, member = Classes(own), Member(known)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            out = []
            for block in blocks(batch.column("row").field("text")):
                hashes, endings, first = tokens(block)
                older, last, word = classes.contexts(hashes, endings, first).T
                model = tables[0, older, word] + tables[1, last, word] - sums[older, last]
                at, which = member.find(hashes)
                found = np.zeros(len(hashes), bool)
                found[at] = True
                logs = np.zeros(len(hashes))
                logs[at] = np.log10(counts[which] + 1)
                model = model / np.log(10) + inside.log_odds(last, word, at, which)
                total = lambda x: np.add.reduceat(x, first[:-1])
                rest = hashes[~found].view(np.int64)
                cuts = np.concatenate([[0], np.cumsum(~found)])[first]
                out.append((np.diff(first), total(found.astype(np.int64)), total(logs),
                            total(model), rest, np.diff(cuts)))
            if out:
                n, seen, logs, model, rest, many = (np.concatenate(c) for c in zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.array(row + np.arange(len(n))), pa.array(n), pa.array(seen), pa.array(logs),
                     pa.array(model), pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(many)]).astype(np.int32), rest)],
                    ["row", "number", "n_tokens", "seen", "logs", "model", "rest"])
                row += len(n)
    return run


def score_texts(docs: DataFrame, held_out) -> DataFrame:
    """``docs`` as (row, n_tokens, n_known, train_tokens, base_score, score).

    ``held_out`` is a condition on ``docs``; rows that meet it are only scored.
    ``base_score`` and ``score`` are log10 probabilities of the whole text, by
    smoothed word counts and by the model.  A null text is its end alone.
    """
    texts = docs.where(~held_out).select(F.coalesce("text", F.lit("")).alias("text"))
    words = saved(texts.mapInArrow(_count, "word long, ending long, n long").groupBy("word")
                  .agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "words")
    top = words.orderBy(F.desc("n"), "word").limit(LOOKUP_WORDS).toArrow()
    known = top.column("word").to_numpy().astype(np.int64).view(np.uint64)
    counts = top.column("n").to_numpy().astype(np.int64)
    own = known[:OWN_CLASSES]
    if END not in own:  # only where nothing is left to learn from
        own = np.append(own[:OWN_CLASSES - 1], END)

    mass, variety = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in words.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        mass[r.ending], variety[r.ending] = r.n, r.v
    n_tokens, n_words = int(mass.sum()), int(variety.sum())
    endings = top.column("ending").to_numpy()[:OWN_CLASSES]
    for word, ending, n in zip(known[:OWN_CLASSES], endings, counts):
        if word in own:
            at = np.searchsorted(np.sort(own), word)
            mass[ending] -= n
            variety[ending] -= 1
            mass[at] += n
            variety[at] += 1
    shares = (mass + 1) / (mass + 1).sum()

    order = np.argsort(known)
    known, counts = known[order], counts[order]
    word_classes = Classes(own).of(known, top.column("ending").to_numpy()[order])
    often = np.flatnonzero((word_classes >= OWN_CLASSES) & (counts >= SEEN_FOR_VECTOR))
    first_places = -1 - (word_classes[often] * LOOKUP_WORDS + often) * CLASSES
    trained = saved(texts.mapInArrow(_train_part(own, shares, known[often], first_places), "place long, value double, n long")
                    .groupBy("place").agg((F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("value"), F.sum("n").alias("n")),
                    "trained")
    averaged = trained.where("place >= 0").toArrow()
    parameters = start_parameters(shares)
    if averaged.num_rows:
        parameters.reshape(-1)[averaged.column("place").to_numpy()] = averaged.column("value").to_numpy()
    pair = -1 - F.col("place")
    word = F.floor(pair / CLASSES)
    fitted = (trained.where("place < 0").select(F.floor(word / LOOKUP_WORDS).alias("class"), (word % LOOKUP_WORDS).alias("word"),
                                                (pair % CLASSES).alias("last"), "n")
              .groupBy("class").applyInArrow(_fit_class(counts), "class long, place long, vector array<double>").toArrow())
    inside = InsideClasses(fitted, len(known), mass + variety + 1)

    tables, sums = score_tables(parameters)
    rows = docs.select(F.struct("*").alias("row"))
    shape = (f"row {rows.schema['row'].dataType.simpleString()}, number long, n_tokens long, seen long, logs double, "
             "model double, rest array<long>")
    scored = saved(rows.mapInArrow(_score(own, tables, sums, inside, known, counts), shape), "scores")
    rare = (scored.select("number", F.explode("rest").alias("word")).join(words.select("word", "n"), "word")
            .groupBy("number").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    base = float(np.log10(n_tokens + n_words + 1))
    return scored.join(rare, "number", "left").select(
        "row", "n_tokens", (F.col("seen") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"), (logs - F.col("n_tokens") * base).alias("base_score"),
        (F.col("model") + logs).alias("score"))


def language_model_from(spark: SparkSession, folder: str) -> DataFrame:
    """Both scores of every document; a seventh of them, by checksum of the id, is held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = lambda column: F.coalesce(F.crc32(column.cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = score_texts(docs, held_out(F.col("doc_id")))
    return scored.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
