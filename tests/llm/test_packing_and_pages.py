"""Packing, page text and URL rules; all pages and links are made up."""

import os
import time
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cartwise.llm.html_text import extract_text, learn_weights, main_text
from cartwise.llm.packing import packed_documents, plan_sequences, token_sequences
from cartwise.llm.url_filter import judge_urls


def fewest(lengths, capacity):
    """The least number of sequences, over all subsets."""
    best = {0: (1, 0)}
    for mask in range(1, 1 << len(lengths)):
        options = []
        for i, n in enumerate(lengths):
            if mask >> i & 1:
                k, used = best[mask ^ 1 << i]
                options.append((k, used + n) if used + n <= capacity else (k + 1, n))
        best[mask] = min(options)
    return best[(1 << len(lengths)) - 1][0]


@pytest.mark.parametrize("seed", range(20))
def test_plan_is_complete_and_smallest(seed):
    lengths = random.Random(seed).choices(range(1, 21), k=10)
    plan = plan_sequences(Counter(lengths), 20)
    assert all(sum(together) <= 20 for _, together in plan)
    assert sum((Counter({n: k * times for n, k in Counter(t).items()}) for times, t in plan), Counter()) == Counter(lengths)
    assert sum(times for times, _ in plan) == fewest(lengths, 20)


def test_packed_tokens_equal_the_tokenizer(spark):
    texts = [None, "", "a  b \n c", " lead and trail ", "word " * 900, "it's 42 ünï—x y", "tab\tand\r\nend"] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    packed = packed_documents(docs, capacity=64, with_ids=True)
    rows = packed.collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.id, r.piece)):
        assert r.start == len(whole[r.id])
        whole[r.id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    assert whole == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    for places in sequences.values():
        assert [o for o, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:k]) for k in range(len(places))]
    assert sum(len(r.ids) // 4 for r in token_sequences(packed).collect()) == sum(map(len, whole.values()))


def test_search_goes_on_after_a_long_first_plan():
    lengths = [4, 6, 7, 7, 8, 8, 8, 9, 10, 10, 17]
    assert sum(times for times, _ in plan_sequences(Counter(lengths), 20, most_steps=6)) == 5


def test_packed_corpus_holds_its_tokens(spark):
    texts = ["first line\nsecond line", "word " * 1500, ""]
    packed = corpus_pipeline.packing(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = defaultdict(list)
    for r in sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece)):
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert found == {i: tokenizer.encode(t, add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}


PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><a href=/>Home page</a></nav>
<div class="cookie-notice">We use cookies, please accept all of them.</div><{0}><h1>A  title</h1><p>First &amp; <b>best</b>
<p>Second<br>line</p><aside>Read more</aside><form>Sign up</form></{0}><div id=comments><p>I agree with every word!</p></div>
<footer>&copy; site</footer></body></html>"""


def test_main_text_without_menus_notices_and_comments(spark):
    rows = [(1, PAGE.format("article")), (2, PAGE.format("div")), (3, None), (4, ""), (5, "<nav>only a menu</nav>"), (6, "x < y")]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("text", F.lit("old"))
    found = {r.row.page_id: r.text for r in extract_text(pages).collect()}
    assert found[1] == found[2] == "A title\nFirst & best\nSecond line"
    assert found[3] == found[4] == found[5] == "" and found[6] == "x < y"
    assert learn_weights(pages.where("false")) == {} and main_text("<p>Some <i>text", {}) == "Some text"


@pytest.mark.parametrize("wrapper", [
    '<body class="has-sidebar">{}</body>', '<div class="content with-sidebar">{}</div>', '<form id="page">{}</form>',
    '<div class="page-widget"><div class="no-comments">{}</div></div>'])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_wrappers_named_after_side_parts_keep_the_text(wrapper, tag):
    story = " ".join(["A long story with many words in every line of it."] * 20)
    side = "<div class=sidebar>" + "<article class=teaser>Read this next</article>" * 3 + "</div>"
    replies = "<ol id=comments>" + "<li><article class=comment>I agree</article>" * 5 + "</ol>"
    page = wrapper.format(f"<nav>Home</nav><{tag}><header class=entry-header><h1>Title</h1></header><p>{story}</p>"
                          f"<div class=share>Share it</div><p>The end</p></{tag}>{side}{replies}") + "<p>Our site</p>"
    # Without a labelled main part, nothing tells a header's title and a closing line from the rest of a page.
    title = "" if tag == "div" else "Title\n"
    closing = "\nOur site" if tag == "div" and "<form" not in wrapper else ""
    want = f"{title}{story}\nThe end{closing}"
    assert main_text(page, {"tag p": 0.9}) == want


STORY = "<h1>Title</h1><p>" + " ".join(["A short story that is told in a few plain words."] * 5) + "</p>"


@pytest.mark.parametrize("page", [
    "<main>{}</main><section class='comments-area'>{}</section>", "<main>{}<section class='comments-area'>{}</section></main>",
    "<div>{}</div><div class='cookie-banner'>{}</div>", "<div class=cookie-banner>{1}</div><div>{0}</div>",
    "<article>{}</article><div class='terms'>{}</div>", "<div class='page with-comments'>{}<ol id=comments>{}</ol></div>"])
@pytest.mark.parametrize("times", [1, 100])
def test_long_side_parts_never_replace_a_short_story(page, times):
    other = "<p>" + "Something else that many people wrote below. " * 7 * times + "</p>"
    assert main_text(page.format(STORY, other), {}) == main_text(STORY, {}) != ""


def test_time_grows_in_step_with_unclosed_tags():
    def seconds(n):
        start = time.perf_counter()
        main_text("<div class=a>" * n + "word</span></section>" * n, {})
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(16_000) < 12 * seconds(4_000)


def test_repeated_pages_and_a_long_one(spark):
    long_page = f"<article>{'<p>word word</p>' * 60_000}</article>"
    pages = spark.createDataFrame([(1, long_page), (2, STORY), (2, STORY)], "page_id long, html string")
    found = sorted((r.row.page_id, len(r.text)) for r in extract_text(pages, {}).collect())
    assert found == [(1, 60_000 * 10 - 1)] + [(2, len(main_text(STORY, {})))] * 2


def test_longest_site_rule_decides(spark):
    urls = ["http://a.example.org/es/x", "http://example.org/en/12", "http://example.com/de/", "http://notcom/fr/",
            "https://WWW.example.COM/fr/a?b", "http://best-casino.example/", "plain", None]
    found = {r.url: (r.rule, r.verdict) for r in judge_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()}
    assert [found[u] for u in urls] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/de/", "block"), (None, "allow"),
        ("com/fr/", "allow"), (None, "block"), (None, "allow"), (None, "allow")]
