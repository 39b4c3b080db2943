"""Sharding, hard negatives and the filter audit against brute force.

All rows are invented by the tests, odd ones included.
"""

import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwise.llm import hard_negatives as mining
from cartwise.llm import sharding
from cartwise.llm.filter_audit import audit, count_failures
from cartwise.llm.hard_negatives import hard_negatives
from cartwise.llm.sharding import permuted, row_numbers_at, shard_places, text_keys, write_shards

DOCS = "doc_id long, text string, source string, slot string"


def test_permutation_is_one_to_one_and_invertible():
    for n in [*range(1, 70), 1000, 10_007]:
        places = permuted(np.arange(n), n)
        assert sorted(places) == list(range(n))
        assert (permuted(places, n, inverse=True) == np.arange(n)).all()
    assert (permuted(np.arange(1000), 1000, seed=1) != permuted(np.arange(1000), 1000, seed=2)).any()
    far = np.array([0, 10**12 - 1])
    assert (permuted(permuted(far, 10**12), 10**12, inverse=True) == far).all()


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with nulls, repeated rows, null ids, a text of 2 MB and a column named like a result."""
    texts = [None, "", "ab", "ü" * 3, "x y " * 500_000, "same", "same"]
    rows = [(k, texts[k % len(texts)] if k < 60 else f"text {k}", None, "clash") for k in range(200)]
    return spark.createDataFrame(rows + [rows[5]] * 30 + [(None, None, None, None)] * 3, DOCS)


def test_shards_are_equal_gapless_and_computable(docs):
    n = docs.count()
    places = shard_places(text_keys(docs), 7).collect()
    shards = [sorted(r.slot for r in places if r.shard == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in shards) and {len(s) for s in shards} <= {n // 7, n // 7 + 1}
    assert all(row_numbers_at(r.shard, [r.slot], n, 7)[0] == r.number for r in places)
    again = shard_places(text_keys(docs.repartition(5, "text")), 7).collect()
    assert sorted(map(str, again)) == sorted(map(str, places))
    assert shard_places(text_keys(docs.limit(0))).count() == 0


def test_many_copies_are_numbered_in_parts(docs, monkeypatch):
    monkeypatch.setattr(sharding, "COPIES_AT_ONCE", 4)
    assert sorted(r.number for r in sharding.numbered(text_keys(docs)).collect()) == list(range(docs.count()))


def test_written_shards_hold_every_row(spark, docs, scratch_dir):
    write_shards(docs, scratch_dir + "/shards", 4)
    written = spark.read.parquet(scratch_dir + "/shards")
    assert written.select("row.*").exceptAll(docs).count() == docs.exceptAll(written.select("row.*")).count() == 0
    places = {(r.doc_id, r.shard, r.slot) for r in shard_places(text_keys(docs), 4).collect()}
    assert {(r.doc_id, r.shard, r.slot) for r in written.select("row.doc_id", "shard", "slot").collect()} == places


def brute_negatives(rows, every):
    good = {}
    for id_, label, v in rows:
        if id_ is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            row = (label, [math.floor(x) for x in v])
            good[id_] = min(good.get(id_, row), row)
    out = set()
    for a, (label, v) in good.items():
        if a % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), b, l == label) for b, (l, w) in good.items() if b != a)
        for p, pid in [(-s, b) for s, b, same in ranked if same][:5]:
            hits = [(b, -s) for s, b, same in ranked if not same and 50 * p <= -100 * s <= 95 * p][:3]
            out |= {(a, pid, k + 1, b, p, s) for k, (b, s) in enumerate(hits)}
    return out


@pytest.mark.parametrize("spread", [0.05, 3.0])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, spread):
    """Tight bundles of vectors, where walks stop early, and loose ones; with ties, copies and odd rows."""
    monkeypatch.setattr(mining, "ANCHORS_AT_ONCE", 40)
    monkeypatch.setattr(mining, "CLUSTER_MEMBERS", 8)
    monkeypatch.setattr(mining, "FIRST_STEP", 16)
    rnd = np.random.default_rng(3)
    centres = rnd.normal(size=(12, 8))
    rows = [(k, int(rnd.integers(4)), (20 * centres[k % 12] + 20 * spread * rnd.normal(size=8)).tolist()) for k in range(900)]
    rows += [(1000 + k, k % 4, [5.0] * 8) for k in range(60)] + [rows[3]] * 2 + [(7, 1, [1.0] * 8)]
    rows += [(2000, None, [1.0] * 8), (2005, 1, None), (2010, 1, [float("nan")] * 8), (2015, 1, [None] * 8),
             (2020, 1, [float("inf")] * 8), (2025, 1, [0.0] * 8), (2030, 1, []), (None, 1, [1.0] * 8)]
    table = spark.createDataFrame(rows, "id long, label int, vector array<double>")
    found = hard_negatives(table, F.col("id") % 5 == 0)
    assert {tuple(r) for r in found.collect()} == brute_negatives(rows, 5)
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_walks_stop_early_on_bundled_vectors(monkeypatch):
    rnd = np.random.default_rng(5)
    centres = rnd.normal(size=(50, 16))
    vectors = np.floor(200 * (centres[np.arange(20_000) % 50] + 0.02 * rnd.normal(size=(20_000, 16))))
    ids, labels, scored = np.arange(20_000), np.zeros(20_000, np.int64), []
    everywhere = np.full((200, 1), np.inf)
    block = mining.Block(ids[:200], labels[:200], vectors[:200], -everywhere, everywhere, True, 5)
    compare = block.compare
    monkeypatch.setattr(block, "compare", lambda m, i, *rest: (scored.append(len(m) * len(i)), compare(m, i, *rest)))
    block.start()
    block.search(ids, labels, vectors)
    assert sum(scored) < 0.5 * 200 * 20_000


def test_audit_equals_applying_every_order(spark):
    rnd = random.Random(4)
    def text():
        words = [rnd.choice("one two three four five six".split()) if rnd.random() < 0.4 else str(rnd.random())[2:]
                 for _ in range(rnd.choice([3, 49, 50, 60]))]
        return " ".join(words) + rnd.choice(["", " $", " LOUD" * 9])
    texts = [None, "", "\t\n", *[text() for _ in range(40)]]
    docs = [(k, rnd.choice(texts), rnd.choice(["a", "b", None, ""]), "clash") for k in range(300)]
    docs += [docs[5]] * 2 + [(None, texts[4], "a", None)]
    labels = [(k, rnd.choice([0, 1, None]), rnd.choice([0, 1, None])) for k in range(0, 300, 2)]

    seen, rows = {}, []
    for id_, t, part, _ in docs:
        seen.setdefault(t or "", []).append((id_ is not None, id_ or 0))
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    for id_, t, part, _ in docs:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", t)) > 5 * len(t), "D": bool(re.search(r"[#$%&*|]", t)),
                 "E": min(seen[t]) < (id_ is not None, id_ or 0)}
        rows.append((part or "", {f for f in fails if fails[f]}, *marks.get(id_, (False, False))))
    want, shapley = {}, {}
    for part in ("a", "b", ""):
        for order in itertools.permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            whole = list(left)
            for step, f in enumerate(order, 1):
                out = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                want[part, "".join(order), step] = [len(left), len(out), sum(f in r[1] for r in whole) - len(out),
                                                    sum(r[1] == {f} for r in whole), sum(r[2] for r in out), sum(r[3] for r in out)]
                shapley[part, f] = shapley.get((part, f), 0) + len(out)

    counted = count_failures(spark.createDataFrame(docs, "doc_id long, text string, source string, good string").repartition(3),
                             spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = audit(counted, list("ABCDE")).collect()
    assert len(found) == len(want) == 3 * 600
    for r in found:
        assert list(r)[3:] == want[r.part, r.filter_order, r.step] + [shapley[r.part, r.filter_order[r.step - 1]]]
    assert audit(counted.limit(0), list("ABCDE")).count() == 0
