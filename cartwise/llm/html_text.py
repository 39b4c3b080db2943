"""Main text of web pages as the maximum-scoring stretch of their words and tags.

Words score positive and tags negative.  How much they score is learned from
pages that label their main part themselves, with an ``article`` or ``main``
element: a word counts by how often words under the same landmark belong to
the main part, a tag costs by how often it stands outside.  One linear scan
then finds the contiguous stretch with the highest sum.  Menus and other
elements that are never article text are left out of it, wherever they stand.

Where a page labels its main part, nothing outside it is returned.  An element
named after a side part, such as "comments", is scanned on its own.  As some pages
wrap all their text in such an element, it can still win, but only where hardly
any text stands around it, however long it is itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.columns import table

LABELLED_PAGES = 2000  # about as many are read to learn the weights
SIDE_SHARE = 0.1  # of its score counts for a form or an element with the name of a side part
LEAST_STORY = 20  # words around a side part that make sure that it is one
LEAST_WORTH = 0.1  # words under landmarks that are this rarely in main parts are left out
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/a-z][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)", re.I | re.S)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that never hold article text, and words in the names of side parts.
APART = {"nav", "header", "footer", "aside", "button", "select", "dialog", "menu", "head"}
SIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
              "comments", "consent", "cookie", "cookies", "disqus", "footer", "header", "masthead", "menu", "modal",
              "nav", "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo",
              "related", "replies", "search", "share", "sharing", "sidebar", "skip", "social", "sponsor",
              "sponsored", "subscribe", "toolbar", "widget"}
# "with-sidebar" or "page-widget" name the wrapper of a whole page.
WRAPPER_WORDS = {"has", "layout", "no", "page", "with", "without", "wrapper"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
MAIN = {"article", "main"}


class Scope:
    """A part of a page that is scanned on its own; ``share`` of its score counts against ``outer``."""

    def __init__(self, outer: Scope | None = None, share: float = 1.0):
        self.outer, self.share = outer, share
        self.depth: int = outer.depth + 1 if outer else 0
        self.shut: bool = not share or outer is not None and outer.shut
        self.labelled: Scope | None = None  # scans the main parts in it
        self.has_main = False
        self.best = self.total = 0.0
        self.start, self.found = 0, (0, 0)

    def main_part(self) -> Scope:
        if self.labelled is None:
            self.labelled = Scope(self)
            self.labelled.labelled, self.labelled.shut = self.labelled, False
        self.labelled.has_main = True
        return self.labelled

    def add(self, score: float, end: int) -> None:
        """Go on with the scan by one piece, which ends at ``end``."""
        self.total += score
        if self.total > self.best:
            self.best, self.found = self.total, (self.start, end)
        elif self.total <= 0:
            self.total, self.start = 0.0, end


def parts(page: str) -> Iterator[tuple[str, str, bool, Scope]]:
    """(text or "", tag or landmark, inside the labelled main part, scope) in page order."""
    open_: list[tuple[str, str, bool, Scope]] = [("", "page", False, Scope())]
    names: Counter = Counter()  # of the open elements
    for token in TOKEN.finditer(page):
        text, name = token["text"], token["name"]
        if text is not None:
            yield text, *open_[-1][1:]
        elif name:
            name = name.lower()
            _, landmark, main, scope = open_[-1]
            if not token["close"]:
                named = " ".join(next(filter(None, m), "") for m in NAMED.findall(token["rest"])).lower()
                words = set(re.split(r"[^a-z]+", named)) - {""}
                inner = name in MAIN
                side = {w for one in map(set, map(re.compile(r"[^a-z]+").split, named.split()))
                        if not one & WRAPPER_WORDS for w in one & SIDE_WORDS}
                if main:
                    side.discard("header")
                if name in APART and not (name == "header" and main):
                    scope = Scope(scope, 0.0)
                elif inner:
                    if not side and (name == "main" or not scope.shut):
                        scope = scope.main_part()
                elif (side or name == "form") and name not in ("html", "body"):
                    scope = Scope(scope, SIDE_SHARE)
                if name not in VOID and not token["rest"].endswith("/") and (
                        named or name in APART or inner or name in {"div", "section", "body", "form"}):
                    mark = f"{name}.{min(words)}" if words else name if name not in ("div", "section") else landmark
                    open_.append((name, mark, main or inner, scope))
                    names[name] += 1
                yield "", name, main or inner, scope
            else:
                yield "", name, main, scope
                while names[name]:
                    last = open_.pop()[0]
                    names[last] -= 1
                    if last == name:
                        break


def learn_weights(pages: DataFrame) -> dict[str, float]:
    """The share of each landmark's words, and of each tag, inside labelled main parts.

    ``pages`` (html) may have any size; about ``LABELLED_PAGES`` labelled ones,
    chosen by their hash, are read.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for frame in frames:
            for page in frame["html"]:
                for text, name, main, scope in parts(page or ""):
                    if scope.share == 1.0:
                        total["word " + name if text else "tag " + name, main] += len(text.split()) if text else 1
        yield pd.DataFrame([(k, inside, n) for (k, inside), n in total.items()], columns=["name", "inside", "n"])

    labelled = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    share = min(1.0, LABELLED_PAGES / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).select("html")
    sums = (sample.mapInPandas(count, "name string, inside boolean, n long").groupBy("name")
            .agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n")))
    return {r["name"]: (r.inside + 0.5) / (r.n + 1) for r in sums.collect()}


def best_scope(scopes: set[Scope]) -> Scope:
    """The scope whose stretch wins: from the inside out, each competes with those right inside it."""
    for scope in list(scopes):
        while scope.outer and scope.outer not in scopes:
            scope = scope.outer
            scopes.add(scope)
    # Whether it is a labelled main part, its score, and the scope itself.
    winners = {scope: (scope.has_main and scope.best > 0, scope.best, scope) for scope in scopes}
    for scope in sorted(scopes, key=lambda s: (-s.depth, s.found)):
        if scope.outer:
            labelled, score, inner = winners[scope]
            if scope.share < 1.0:
                labelled, score = False, scope.share * score if scope.outer.best < LEAST_STORY else 0.0
            winners[scope.outer] = max(winners[scope.outer], (labelled, score, inner), key=lambda w: w[:2])
    return next(winners[scope][2] for scope in scopes if not scope.outer)


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The text of the best stretch: blocks joined by a line break, white space reduced.

    A null or empty page, and one without words outside menus and the like, has none.
    """
    kept: list[tuple[str, Scope | None]] = []  # tags break the lines of every scope
    scopes = set()
    for text, name, _, scope in parts(page or ""):
        if not text:
            kept.append((" " if name == "br" else "" if name in INLINE else "\n", None))
            score = weights.get("tag " + name, 0.9) - 1.0
        elif (worth := weights.get("word " + name, 0.7)) < LEAST_WORTH:
            continue
        else:
            plain = " ".join(f".{unescape(text) if '&' in text else text}.".split())[1:-1]
            kept.append((plain, scope))
            score = len(plain.split()) * worth
        scopes.add(scope)
        scope.add(score, len(kept))
    if not scopes:
        return ""
    winner = best_scope(scopes)
    blocks = "".join(piece for piece, scope in kept[slice(*winner.found)] if scope in (None, winner)).split("\n")
    return "\n".join(filter(None, (" ".join(b.split()) for b in blocks)))


def extract_text(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``pages`` as (row, text); ``row`` holds the input row, whose column ``html`` is read."""
    weights = learn_weights(pages) if weights is None else weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py(), weights) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    rows = pages.select(F.struct(*[c for c in pages.columns if c != "html"]).alias("row"), "html")
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string")


def html_text_from(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))
