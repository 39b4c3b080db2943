"""Operators on documents against plain brute force, over rows that the test makes up.

The texts are invented, and so are the addresses, card numbers and links in them.
"""

import hashlib
import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwise.llm import jaccard_join, language_model, repeated_passages
from cartwise.llm.decontaminate import find_items
from cartwise.llm.jaccard_join import drop_near_copies, similar_in_region, similar_texts
from cartwise.llm.language_model import score_texts
from cartwise.llm.line_dedup import drop_repeated_lines
from cartwise.llm.personal_data import personal_spans
from cartwise.llm.quality_rules import host_verdicts, judge_documents
from cartwise.llm.repeated_passages import remove_repeats

SPACE = r"[^\x20\x09-\x0D]+"


def prose(seed, n):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(["the", "of", "and"]) if rnd.random() < 0.3 else
                    "".join(rnd.choices("abdeilnorstué", k=6)) for _ in range(n))


BASE = prose(1, 300)
WORDS = BASE.split()
NEAR = " ".join(WORDS[:150] + ["changed"] + WORDS[151:])
TEXTS = [None, "", " \n\t", "short text", BASE, BASE.upper(), NEAR, NEAR, prose(2, 40) + "\n" + BASE[:400] + "\n" + prose(3, 40),
         BASE + "\n" + prose(4, 2000), "ab" * 300, "one\nsame line in both\n", "two\nSame line in both \n", prose(5, 8000)]


@pytest.fixture(scope="module")
def docs(spark):
    """All texts, a repeated row, a null id, and columns that clash with results."""
    rows = [(k, t, None if k == 3 else "host", 7, "x") for k, t in enumerate(TEXTS)]
    rows += [rows[4], (None, "no id here but some words", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int, row string").repartition(3)


def test_similar_texts_equal_brute_force(spark, docs):
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    rows = texts.collect()

    def shingles(text):
        words = re.findall(SPACE, (text or "").encode().lower().decode())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(r.text) for r in rows]
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            group = [group[i] if g == group[j] else g for g in group]
    want = {frozenset((rows[i].id, rows[i].text) for i in range(len(rows)) if group[i] == g) for g in group}
    found = {}
    by_id = {r.id: r.text for r in rows}
    for r in similar_texts(texts).collect():
        found.setdefault(r.component if r.component is not None else ("none", r.id), set()).add((r.id, by_id[r.id]))
    assert {frozenset(v) for v in found.values()} == want
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {min((i for i, _ in g), key=lambda i: (i is not None, i)) for g in want}


def test_large_region_is_joined_in_small_groups(spark, monkeypatch):
    texts = [" ".join(WORDS[:k] + [f"changed{k}"] + WORDS[k + 1:]) for k in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    monkeypatch.setattr(jaccard_join, "REGION_DOCUMENTS", 32)
    monkeypatch.setattr(jaccard_join, "BIN_DOCUMENTS", 64)
    for name in ("_near", "_join_regions"):
        made = getattr(jaccard_join, name)
        monkeypatch.setattr(jaccard_join, name, lambda *args, made=made: bounded(made(*args), 400))
    assert similar_texts(docs).select("component").distinct().count() == 1


def test_region_join_links_by_exact_similarity():
    import numpy as np
    sets = [np.arange(a, a + 100, dtype=np.uint64) for a in (0, 5, 10, 60, 500)]
    assert similar_in_region(sets, 85).tolist() == [0, 0, 0, 3, 4]


def test_removed_bytes_equal_brute_force(docs):
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    rows = sorted({(r.id, r.text or "") for r in texts.collect()}, key=lambda r: (r[0] is not None, r[0] or 0))
    seen, want = set(), {}
    for id_, text in rows:
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        want[id_] = bytes(b for b, g in zip(data, gone) if not g)
    found = remove_repeats(texts).collect()
    assert len(found) == docs.count()
    assert all(bytes(r.kept) == want[r.id] and r.n_removed == r.n_bytes - len(r.kept) for r in found)


def bounded(run, most):
    """``run`` on groups of at most ``most`` rows; a larger one fails."""
    def checked(rows):
        assert len(rows) <= most, len(rows)
        return run(rows)
    return checked


def test_passage_that_most_documents_share_fits_many_tasks(spark, monkeypatch):
    passage = prose(50, 40)
    edges = [prose(60 + k, 12) for k in range(7)]
    texts = [f"{prose(1000 + k, 20)} {edges[k % 7]} {passage} {edges[k % 5]} {prose(2000 + k, 20)}" for k in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(3, texts[3]), (None, texts[8])], "id long, text string")
    whole = {r.id: (bytes(r.kept), r.n_spans) for r in remove_repeats(docs).collect()}
    monkeypatch.setattr(repeated_passages, "STRETCHES_OF_ANCHOR", 20, raising=False)
    monkeypatch.setattr(repeated_passages, "STRETCHES_IN_BIN", 40)
    monkeypatch.setattr(repeated_passages, "_sort_stretches", bounded(repeated_passages._sort_stretches, 150))
    assert {r.id: (bytes(r.kept), r.n_spans) for r in remove_repeats(docs).collect()} == whole
    assert passage.encode() in whole[None][0] and passage.encode()[50:-50] not in whole[0][0]


def test_items_are_found_word_by_word(spark, docs):
    items = spark.createDataFrame([(1, " ".join(WORDS[40:60])), (1, None), (2, "Short, text!"), (3, prose(9, 30)), (4, "")],
                                  "id long, text string")
    found = {r.row.doc_id: r for r in find_items(docs, items).collect()}
    assert found[4]["items"] == ["1"] and found[4].hit == list(range(40, 60))
    assert found[3]["items"] == ["2"] and found[3].hit == [0, 1]
    assert not found[13].hit and not found[0].hit and not found[None].hit


def test_bad_hosts_lose_their_documents(spark, docs):
    rows = [(i, prose(100 + i, 60), "good") for i in range(30)] + [(i, "junk", "bad") for i in range(30, 58)]
    rows += [(58, prose(200, 60), "bad"), (59, prose(201, 60), None), (60, "junk", "small"), (61, prose(202, 60), "small")]
    found = {r.row.doc_id: r for r in judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(found[i].kept for i in range(30)) and found[59].kept
    assert not found[58].kept and not found[58].base_failed
    assert found[30].base_failed
    assert judge_documents(docs).count() == docs.count()


def test_chance_failures_do_not_condemn_small_hosts(spark):
    rnd = random.Random(8)
    rows = [(f"small{h}", int(rnd.random() < 0.1)) for h in range(3000) for _ in range(rnd.randint(1, 4))]
    found = host_verdicts(spark.createDataFrame(rows, "host string, short int"))
    assert found.where("rejected").count() == 0
    rows += [(f"bad{h}", int(rnd.random() < 0.9)) for h in range(300) for _ in range(40)]
    found = host_verdicts(spark.createDataFrame(rows, "host string, short int")).where("rejected")
    assert found.where("host like 'bad%'").count() == 300


def test_measures_equal_brute_force(docs):
    def measures(text):
        words = re.findall(SPACE, text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if re.search(SPACE, line)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))

    odd = "a # b\n \na # b\n" + "one two three four five six seven eight nine\n" * 3 + "é" * 9
    rows = docs.unionByName(docs.where("doc_id = 9").withColumn("text", F.repeat(F.lit(odd), 3000)))  # over half a megabyte
    for r in judge_documents(rows).collect():
        want = measures(r.row.text or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])


def test_model_beats_counts_on_held_out_texts(spark):
    # Two made-up languages: the words before tell which one comes next.
    rnd = random.Random(3)
    tongues = [["".join(rnd.choices(a, k=4)) + e for _ in range(400)] for a, e in (("aeiou", "xa"), ("bcdfg", "zo"))]
    rows = [(i, " ".join(rnd.choices(tongues[i % 2], k=200))) for i in range(2000)] + [(2000, None), (2001, "unseen")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = {r.row.doc_id: r for r in score_texts(docs, F.col("doc_id") >= 1950).collect()}
    assert len(found) == 2002
    assert sum(found[i].score - found[i].base_score for i in range(1950, 2000)) > 50 * 200 * 0.05
    assert found[2000].n_tokens == 1 and found[2001].n_known == 1


def test_words_of_a_class_share_all_its_probability():
    import numpy as np
    import pyarrow as pa
    # Words 0 to 29 follow class 3, the others class 9; all are in class 250.
    word, last = (a.ravel() for a in np.meshgrid(np.arange(60), [3, 9], indexing="ij"))
    n = np.where((word < 30) == (last == 3), 50, 1)
    counts = np.bincount(word, n).astype(np.int64)
    fitted = language_model._fit_class(counts)(pa.table({"class": np.full(len(n), 250), "word": word, "last": last, "n": n}))
    room = np.ones(language_model.CLASSES)
    room[250] = (counts + 1).sum()
    inside = language_model.InsideClasses(fitted, 60, room)
    for before in (3, 9, 77):
        places = np.arange(60)
        chances = (counts + 1) * 10 ** inside.log_odds(np.full(60, before), np.full(60, 250), places, places)
        assert abs(chances.sum() - 1) < 1e-4
        assert {3: chances[:30].sum() > 0.8, 9: chances[30:].sum() > 0.8}.get(before, True)


def test_repeated_lines_stay_in_their_first_document(docs):
    found = {r.row.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert found[11].text == TEXTS[11] and found[12].text == "two\n"
    assert (found[0].text, found[0].n_lines) == ("", 1)


def test_personal_data_needs_its_check_or_context(spark):
    text = "Mail bob@site.example, card 4111 1111 1111 1111 or 4111 1111 1111 1112, ip 10.0.0.1, +44 20 7946 0958"
    spans = spark.createDataFrame([(text,), (None,)], "t string").select(personal_spans(F.col("t")).alias("s")).collect()
    assert [text[s.start:s.end] for s in spans[0].s] == [
        "bob@site.example", "10.0.0.1", "4111 1111 1111 1111", "+44 20 7946 0958"]
    assert spans[1].s == []


def test_secrets_need_a_word_that_names_them(spark):
    key = "a1b2c3d4e5f6g7h8i9j0k1"        # made up for the test
    texts = [f'api_key = "{key}"', f"my password: {key}.", f"see commit {key}", "token " + "a" * 30, f"token {key[:19]}", f"tokens {key}"]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", personal_spans(F.col("t")).alias("s"))
    assert {r.i: [texts[r.i][s.start:s.end] for s in r.s] for r in found.collect()} == {
        0: [key], 1: [key], 2: [], 3: [], 4: [], 5: []}


@pytest.mark.parametrize("operator", [
    judge_documents, drop_repeated_lines, drop_near_copies,
    lambda d: remove_repeats(d.select(F.col("doc_id").alias("id"), "text")),
    lambda d: score_texts(d, F.lit(False)), lambda d: find_items(d, d.select(F.col("doc_id").alias("id"), "text"))])
def test_empty_tables_give_empty_results(docs, operator):
    assert operator(docs.where("false")).count() == 0
