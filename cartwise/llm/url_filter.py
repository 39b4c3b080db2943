"""Judge URLs by pattern rules that are indexed by their rarest literal token.

A rule is a regular expression over host and path plus the literal text that
every match contains.  Token frequencies over all URLs decide which complete
token of that text indexes the rule; a URL's own tokens then fetch candidate
rules, and only those candidates run their regular expression.
"""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.columns import ascii_lower, table

TOKEN = "[A-Za-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """``literal`` pads each complete token by another character or the text's end."""
    name: str
    action: str
    pattern: str
    literal: str
    named: bool
    weight: int


def site_rule(action: str, rule: str) -> Rule:
    """A rule ``host/path``: the host, its subdomains, and paths that start so."""
    open_end = re.sub(r"[A-Za-z0-9]+$", "", rule)  # a path may go on in its last token
    return Rule(rule, action, r"^(?:[^/]*\.)?" + re.escape(rule), open_end, True, len(rule))


def host_word_rule(word: str) -> Rule:
    """Block hosts that have the word between separators, as in ``best-casino.example``."""
    return Rule(word, "block", rf"^(?:[^/]*[^a-z0-9/])?{re.escape(word)}(?![a-z0-9])[^/]*(?:/|$)",
                word, False, 0)


SITE_RULES = (site_rule("allow", "org/"), site_rule("block", "example.org/es/"),
              site_rule("block", "example.org/en/1"), site_rule("allow", "com/fr/"),
              site_rule("block", "com/de/"))

# Words in host names that mark gambling, pill, spam, adult and advert sites.
UNWANTED_HOST_WORDS = ("ads", "adserver", "adult", "bet", "bets", "betting", "bingo", "casino",
                       "casinos", "doubleclick", "escort", "gambling", "jackpot", "lottery",
                       "payday", "pharma", "pills", "poker", "porn", "replica", "sex", "slots",
                       "spam", "tracker", "viagra", "warez", "xxx")
DEFAULT_RULES = SITE_RULES + tuple(map(host_word_rule, UNWANTED_HOST_WORDS))


def rule_table(spark: SparkSession, rules) -> DataFrame:
    names = list(Rule.__dataclass_fields__)
    rows = [F.struct(*[F.lit(v).alias(n) for n, v in zip(names, astuple(r))]) for r in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(urls: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """(url, host, path, rule, verdict) for every distinct value of the column ``url``.

    The heaviest matching rule decides, a block before an allow and then the
    smaller name among equals.  ``rule`` is null when no site rule matches;
    with no match at all the verdict is allow.  A null URL, or one without
    ``://``, has an empty host and path.
    """
    after = F.regexp_extract("url", r"(?s)^.*?://([^?#]*)", 1)
    sites = (urls.select("url").distinct()
             .select("url", F.coalesce(after, F.lit("")).alias("rest"))
             .select("url", ascii_lower(F.regexp_extract("rest", "^[^/]*", 0)).alias("host"),
                     F.regexp_extract("rest", "(?s)/.*$", 0).alias("path"))
             .withColumn("site", F.concat("host", "path")))
    tokens = sites.select("url", "site", F.explode(F.array_distinct(
        F.regexp_extract_all("site", F.lit(TOKEN), F.lit(0)))).alias("token"))

    # The rule table is a fixed argument of a few rows, so its joins broadcast it.
    listed = rule_table(urls.sparkSession, rules)
    words = listed.select("name", "pattern", F.explode(
        F.regexp_extract_all("literal", F.lit(TOKEN), F.lit(0))).alias("token"))
    seen = (tokens.join(F.broadcast(words.select("token").distinct()), "token")
            .groupBy("token").agg(F.count("*").alias("n")))
    index = (words.join(seen, "token", "left")
             .groupBy("name", "pattern")
             .agg(F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token"))
             .join(F.broadcast(listed), ["name", "pattern"]))

    best = (tokens.join(F.broadcast(index), "token")
            .where(F.regexp_like("site", F.col("pattern")))
            .groupBy("url")
            .agg(F.min_by(F.struct("name", "named", "action"),
                          F.struct(-F.col("weight"), F.col("action") != "block", "name")).alias("hit")))
    return (sites.join(best, "url", "left")
            .select("url", "host", "path",
                    F.when(F.col("hit.named"), F.col("hit.name")).alias("rule"),
                    F.coalesce("hit.action", F.lit("allow")).alias("verdict")))


def url_filter_from(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL, with the site rule that made it."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    judged = judge_urls(pages).withColumnRenamed("url", "judged")
    return (pages.join(judged, F.col("url").eqNullSafe(F.col("judged")), "left")
            .select("page_id", "host", "path", "rule", "verdict"))
