"""Personal data in texts: known forms, and identifiers found by the contexts they share.

Addresses, card numbers and phone numbers have a form of their own. Others, such
as access tokens, passport numbers or local phone numbers, show by the words
around them. Bootstrapping finds them: values of a known form are seeds; what
stands around them ("token = ", "call me at", "is my number") are patterns;
patterns and values form a graph whose scores are passed to and fro, and what
stands in a trusted pattern is taken for an identifier, whatever its form.

Everything is a Spark expression; texts are read once and only spans, with a few
words around them, are kept.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.tables import pinned, read_table
from martforge.operators.skew import splittable

# Each expression finds what its plain form in the comment finds. Possessive repeats and the conditions on the character
# before make one pass of it, also on very long words and numbers.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"  # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"  # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
CARD = r"(?<![0-9])[0-9]++(?:[ -][0-9]++)*+"  # [0-9]([ -]?[0-9])+
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# What may be an identifier: digits in groups, a word that holds a digit, or any word right after ':' or '='.
CANDIDATE = (r"(?<![A-Za-z0-9._+/@-])(?:\+?\(?[0-9]++(?:[ ()./-]{1,2}+[0-9]++)++(?![A-Za-z0-9@_])"
             r"|(?=[A-Za-z0-9._+/@-]{6})(?:(?=[A-Za-z._+/@-]*+[0-9])|(?<=[:=] {0,1}[\"']{0,1}))[A-Za-z0-9]++(?:[._+/@-]++[A-Za-z0-9]++)*+)")
# Forms of keys that are identifiers wherever they stand: access key ids and hexadecimal digests.
KEY = r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|[0-9a-f]{40}|[0-9a-f]{64})(?![A-Za-z0-9])"

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<start:int,end:int,value:string,before:string,after:string>>"
ROUNDS = 3
# Score from which a pattern is trusted. One seed alone gives its pattern 0.5.
TRUSTED = 0.7
# How far from a value its patterns reach, and the longest identifier, in characters.
REACH = 80
LONGEST = 128


def find_spans(text: Column, pattern: str, valid: Callable[[Column], Column] | None = None) -> Column:
    """Array of the matches of ``pattern``: start and end in code points (end exclusive), value, and the text before and after.

    ``before`` and ``after`` reach to the next match, at most ``REACH`` characters.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), end.alias("end"), part["match"].alias("value"),
                        F.right(part["gap"], F.lit(REACH)).alias("before"), F.left(part["next"], F.lit(REACH)).alias("after"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).cast(SPANS).alias("spans"))

    # There is one gap more than matches: each match stands between two.
    parts = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("match"),
                         F.slice(gaps, 2, F.size(matches)).alias("next"))
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), add)["spans"]
    return F.filter(found, lambda s: valid(s["value"])) if valid else found


def patterns_around(span: Column) -> Column:
    """The patterns a span stands in, with ``_`` for its value.

    They are a label with ':' or '=', the two and the three words before it, and
    the two words after it. Words count only within the span's sentence.
    """
    def words(part: Column) -> Column:
        return F.filter(F.split(F.lower(part), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    label = F.regexp_extract(span["before"], r"([\p{L}_]{2,30}+) ?[:=] ?[\"']?$", 1)
    before = words(F.regexp_extract(span["before"], r"[^.!?\n]*+$", 0))
    after = words(F.regexp_extract(span["after"], r"^[^.!?\n]*+", 0))
    return F.array_compact(F.array(
        F.when(label != "", F.concat(F.lower(label), F.lit(": _"))),
        *[F.when(F.size(before) >= n, F.concat(F.array_join(F.slice(before, -n, n), " "), F.lit(" _"))) for n in (2, 3)],
        F.when(F.size(after) >= 2, F.concat(F.lit("_ "), F.array_join(F.slice(after, 1, 2), " ")))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)


def is_card(value: Column) -> Column:
    """13 to 19 digits whose Luhn sum ends in 0."""
    digits = F.filter(F.split(F.reverse(_digits(value)), ""), lambda d: d != "")
    weighted = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.when(F.length(_digits(value)).between(13, 19), F.aggregate(weighted, F.lit(0), lambda a, b: a + b) % 10 == 0).otherwise(False)


def is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def trusted_patterns(found: DataFrame, rounds: int = ROUNDS, trusted: float = TRUSTED) -> DataFrame:
    """The patterns that mostly hold identifiers.

    ``found`` has pattern, value and seed (1.0 for a value of a known form, else
    0.0). A pattern's score is the mean of its values' scores, with one worthless
    value added so that few examples prove little. A value scores as the best of
    its patterns, a seed always 1. Patterns with too few different values to be
    trusted are left out from the start.
    """
    pairs = found.groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
    least = math.ceil(trusted / (1 - trusted))
    common = pairs.groupBy("pattern").agg(F.count(F.lit(1)).alias("values")).where(F.col("values") >= least)
    pairs = pinned(pairs.join(splittable(common, "pattern"), "pattern", "left_semi"))
    values = pairs.select("pattern", "value", "seed", F.col("seed").alias("score"))
    for step in range(rounds):
        scores = values.groupBy("pattern").agg((F.sum("score") / (F.count(F.lit(1)) + 1)).alias("trust"))
        if step < rounds - 1:
            best = pairs.join(splittable(scores, "pattern"), "pattern") \
                .groupBy("value").agg(F.greatest(F.max("seed"), F.max("trust")).alias("score"))
            values = pairs.join(splittable(best, "value"), "value")
    return scores.where(F.col("trust") >= trusted)


def find_private_data(documents: DataFrame) -> DataFrame:
    """Per document: doc_id and arrays of spans: email, ip, card, phone and secret.

    ``secret`` holds keys of a known form and the values in trusted patterns,
    but nothing that overlaps a span of another kind. A null text has no spans.
    Repeated rows are alike; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    nothing = F.array().cast(SPANS)
    digit = F.col("digit")
    value = lambda s: s["value"]
    known = lambda v: v.rlike(f"^(?:{EMAIL}|{KEY})$") | v.rlike(f"^{IP}$") & is_ip(v) | v.rlike(f"^{PHONE}$") & is_phone(v) \
        | v.rlike(f"^{CARD}$") & is_card(v)
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    candidates = F.transform(
        find_spans(F.col("text"), CANDIDATE, lambda v: F.length(v).between(6, LONGEST)),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), value(s).alias("value"),
                           known(value(s)).alias("known"), patterns_around(s).alias("patterns")))
    scanned = pinned(
        documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"), text.rlike("[0-9]").alias("digit"))
        .select(
            "doc_id", "text_hash",
            plain(F.when(F.contains("text", F.lit("@")), find_spans(F.col("text"), EMAIL)).otherwise(nothing)).alias("email"),
            plain(F.when(digit, find_spans(F.col("text"), IP, is_ip)).otherwise(nothing)).alias("ip"),
            plain(F.when(digit, find_spans(F.col("text"), CARD, is_card)).otherwise(nothing)).alias("card"),
            plain(F.when(digit & F.contains("text", F.lit("+")), find_spans(F.col("text"), PHONE, is_phone)).otherwise(nothing)).alias("phone"),
            plain(F.when(digit, find_spans(F.col("text"), KEY)).otherwise(nothing)).alias("keys"),
            F.when(digit | F.col("text").rlike("[:=]"), candidates).alias("candidates")))
    around = scanned.select("doc_id", "text_hash", F.explode("candidates").alias("span")) \
        .select("doc_id", "text_hash", "span.*").withColumn("pattern", F.explode("patterns"))
    trusted = trusted_patterns(around.select("pattern", "value", F.col("known").cast("double").alias("seed")))
    inside = around.where(~F.col("known")).join(splittable(trusted, "pattern"), "pattern", "left_semi") \
        .groupBy(F.col("doc_id").alias("doc"), F.col("text_hash").alias("hash")) \
        .agg(F.collect_set(F.struct("start", "end")).alias("inside"))

    base = F.concat(*map(F.col, KINDS))
    secret = F.filter(F.array_union("keys", F.coalesce("inside", plain(nothing))),
                      lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return scanned.join(inside, F.col("doc_id").eqNullSafe(F.col("doc")) & (F.col("text_hash") == F.col("hash")), "left") \
        .select("doc_id", *KINDS, F.array_sort(secret).alias("secret"))


def span_list(kinds: tuple[str, ...]) -> Column:
    """All spans of ``kinds`` as kind:start:end, joined by commas."""
    def of(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*map(of, kinds)), ",")


def private_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    return find_private_data(read_table(spark, folder, "documents")).select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(span_list(KINDS), 256).alias("base_sha256"), span_list((*KINDS, "secret")).alias("spans"))
