"""Find personal data: patterns propose, checksums confirm, context adjusts.

Every kind has a regular expression that proposes spans, an optional check of
the proposed text (Luhn digits for payment cards, remainder 1 modulo 97 for
bank accounts, ranges for addresses), and words which raise the score when
they stand near the span.  Spans with a score of at least ``MIN_SCORE`` stay.
Emails, addresses, cards and international phone numbers that pass their
check reach it without context; bank accounts do by their checksum; local phone
and identity numbers look like any other number and need a context word.  So do keys and
passwords to a machine: long runs of letters and digits that nobody would read.

The expressions are written so that a regular expression engine passes over
each text once: a match can only start where a run of its characters starts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.columns import table

MIN_SCORE = 0.7
CONTEXT_BONUS = 0.3
CONTEXT_CHARS = 40
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


@dataclass(frozen=True)
class Kind:
    """Every text with a match contains ``hint``, or matches the cheap expression ``digits``."""
    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    hint: str
    digits: str = r"[0-9][ -]?[0-9]"


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def mod_97(account: Column) -> Column:
    """The account number, first four characters last and letters as 10..35, modulo 97."""
    plain = F.regexp_replace(account, " ", "")
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), step)


KINDS = (
    Kind("email",
         r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda t: F.lit(True), 0.9, "e-?mail|mail|contact|kontakt|correo|courriel", "@"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda t: t.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"), 0.7, "ip|address|host|server|login", "."),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
         lambda t: F.call_function("luhn_check", digits(t)), 0.8, "card|visa|mastercard|credit|karte|tarjeta|carte", ""),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda t: F.length(digits(t)).between(9, 15), 0.8, "phone|tel|call|mobile|fax|telefon", "+"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])",
         lambda t: mod_97(t) == 1, 0.8, "iban|account|bank|konto|cuenta|compte", ""),
    Kind("local_phone", r"(?<![0-9+-])(?<![0-9+][ .(])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])",
         lambda t: F.lit(True), 0.4, "phone|tel|call|mobile|fax|telefon", ""),
    Kind("identity_number", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda t: ~t.rlike("^(?:000|666|9)|-00-|-0000$"), 0.4, "ssn|social security", ""),
    Kind("secret", r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
         lambda t: t.rlike("[0-9]") & t.rlike("[A-Za-z]"), 0.4,
         "token|secret|password|passwd|credentials?|bearer|(?:api|access|private|secret)[ _-]?key", "", "[0-9]"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def spans_of(kind: Kind, text: Column) -> Column:
    """The kind's spans in page order: struct(kind, start, end, score), in code points."""
    gaps = F.split(text, kind.pattern, -1)
    proposed = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))

    def place(gaps: Column, proposed: Column) -> Column:
        sized = F.transform(proposed, lambda t, i: F.struct(
            F.char_length(F.get(gaps, i)).alias("gap"), F.char_length(t).alias("n"), t.alias("t"),
            F.concat(F.right(F.get(gaps, i), F.lit(CONTEXT_CHARS)), F.lit(" "),
                     F.left(F.get(gaps, i + 1), F.lit(CONTEXT_CHARS))).alias("near")))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(
            "array<struct<start:int,end:int,t:string,near:string>>").alias("out"))
        return F.aggregate(sized, start, lambda acc, x: F.struct(
            (acc["at"] + x["gap"] + x["n"]).alias("at"),
            F.concat(acc["out"], F.array(F.struct(
                (acc["at"] + x["gap"]).alias("start"), (acc["at"] + x["gap"] + x["n"]).alias("end"),
                x["t"].alias("t"), x["near"].alias("near")))).alias("out")))["out"]

    near = rf"(?i)(?<![a-z])(?:{kind.context})(?![a-z])"
    scored = F.transform(
        F.filter(place(gaps, proposed), lambda s: kind.valid(s["t"])),
        lambda s: F.struct(F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                           (F.lit(kind.score) + F.when(s["near"].rlike(near), CONTEXT_BONUS)
                            .otherwise(0.0)).alias("score")))
    possible = text.contains(kind.hint) if kind.hint else text.rlike(kind.digits)
    return F.when(possible, F.filter(scored, lambda s: s["score"] >= MIN_SCORE)).otherwise(
        F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>"))


def personal_spans(text: Column) -> Column:
    """All spans of a text, by kind in the order of ``KINDS``, then by start.

    Kinds are judged on their own, so spans of two kinds may overlap.  Null
    and empty texts have none.
    """
    whole = F.coalesce(text, F.lit(""))
    return F.concat(*[spans_of(kind, whole) for kind in KINDS])


def personal_data_from(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of each basic kind, a digest of those spans, all spans, and their number."""
    found = (table(spark, folder, "documents")
             .select("doc_id", personal_spans(F.col("text")).alias("found")))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(k) for k in BASE_KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
                        F.size("found").cast("long").alias("n_spans"))
