"""Document fingerprints that change with a text's edit distance, by order MinHash.

A text is a sequence of short pieces of its words. Its k-mers carry an
occurrence number, so repeats count, and are hashed onto a ring. From each of
many fixed points on the ring the next few k-mers are the minimal ones; their
hashes, joined in the order in which they stand in the text, give one signature.
Two texts share a signature only if they share these k-mers in the same order.

Everything is a Spark expression over arrays that grow with one text only.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm.tables import read_table

# Pieces of a k-mer, k-mers of a signature, signatures of a fingerprint.
PIECES, TUPLE, SIGNATURES = 3, 2, 64
PIECE = r"[^\x20\x09-\x0D]{1,4}"
_DIGITS = 4  # hexadecimal digits of a signature
# A k-mer on the ring: its hash in the high bits, its place in the text in the low ones.
_PLACE_BITS = 24
_PLACES = (1 << _PLACE_BITS) - 1


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _on_ring(key: Column, place: Column) -> Column:
    return key.bitwiseAND(~_PLACES).bitwiseOR(place.bitwiseAND(_PLACES))


def _kmers(text: Column) -> Column:
    """Each k-mer's hash and place, sorted. The first k-mers begin before the text, so short texts have some as well."""
    pieces = F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), lambda p: F.xxhash64(p))
    return _with(pieces, lambda p: F.sort_array(F.transform(p, lambda piece, i: _on_ring(
        F.xxhash64(piece, *[F.get(p, i - back) for back in range(1, PIECES)]), i.cast("long")))))


def _numbered(kmers: Column) -> Column:
    """The ring: first occurrences keep their hash, later ones get another by their number. Sorted."""
    another = lambda i: F.coalesce(F.shiftright(F.get(kmers, i).bitwiseXOR(F.get(kmers, i - 1)), _PLACE_BITS) != 0, F.lit(True))
    firsts = F.filter(F.sequence(F.lit(0), F.size(kmers) - 1), another)

    def ring(starts: Column) -> Column:
        ends = F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.size(kmers)))
        runs = F.filter(F.zip_with(starts, ends, lambda start, end: F.when(end - start > 1, F.slice(kmers, start + 2, end - start - 1))),
                        lambda run: run.isNotNull())
        later = F.flatten(F.transform(runs, lambda run: F.transform(
            run, lambda kmer, number: _on_ring(F.xxhash64(F.shiftright(kmer, _PLACE_BITS), number), kmer))))
        return F.sort_array(F.concat(F.transform(starts, lambda i: F.get(kmers, i)), later))

    return _with(firsts, lambda starts: F.when(F.size(starts) == F.size(kmers), kmers).otherwise(ring(starts)))


def _signatures(ring: Column) -> Column:
    """One hexadecimal number for each point on the ring, from the k-mers that follow it."""
    n, points = F.size(ring), range(-(1 << 63), 1 << 63, (1 << 64) // SIGNATURES)

    def signature(at: Column) -> Column:
        # Place in the high bits, so sorting restores the order of the text; only the hashes count.
        members = F.sort_array(F.array(*[F.shiftleft(F.get(ring, (at + i) % n), 64 - _PLACE_BITS).bitwiseOR(
            F.shiftrightunsigned(F.get(ring, (at + i) % n), _PLACE_BITS)) for i in range(TUPLE)]))
        return _with(members, lambda m: F.lpad(F.lower(F.hex(F.xxhash64(*[F.shiftleft(F.get(m, F.lit(i)), _PLACE_BITS) for i in range(TUPLE)])
                                                             .bitwiseAND((1 << 4 * _DIGITS) - 1))), _DIGITS, "0"))

    # Bisection: how many k-mers lie before each point.
    steps = F.filter(F.array(*[F.lit(1 << b) for b in reversed(range(30))]), lambda step: step <= n)
    before = _with(steps, lambda s: F.transform(F.array(*map(F.lit, points)), lambda point: F.aggregate(
        s, F.lit(0), lambda at, step: F.when((at + step <= n) & (F.get(ring, at + step - 1) < point), at + step).otherwise(at))))
    return F.array_join(F.transform(before, signature), "")


def fingerprint(text: Column) -> Column:
    """The signatures of a text as one string. Equal texts have equal ones; a null or blank text has an empty one."""
    kmers = _kmers(F.coalesce(text, F.lit("")))
    return _with(kmers, lambda k: F.when(F.size(k) == 0, "").otherwise(_with(_numbered(k), _signatures)))


def likeness(one: Column, other: Column) -> Column:
    """The share of their k-mers that two texts have in common, from 0 to 1, estimated from their fingerprints.

    A signature is shared if all k-mers of its tuple are, each with the
    probability of the texts' Jaccard similarity.
    """
    part = lambda fingerprint, i: F.substr(fingerprint, i * _DIGITS + 1, F.lit(_DIGITS))
    equal = F.size(F.filter(F.sequence(F.lit(0), F.lit(SIGNATURES - 1)), lambda i: part(one, i) == part(other, i)))
    jaccard = F.pow(equal / F.lit(float(SIGNATURES)), F.lit(1 / TUPLE))
    return F.when(one == other, 1.0).when((one == "") | (other == ""), 0.0).otherwise(2 * jaccard / (1 + jaccard))


def document_fingerprints(documents: DataFrame) -> DataFrame:
    """doc_id and fingerprint of each document. Repeated rows are alike; other columns are ignored."""
    return documents.select("doc_id", fingerprint(F.col("text")).alias("fingerprint"))


def with_next_document(documents: DataFrame, columns: list[str], ranges: int | None = None) -> DataFrame:
    """``documents`` with the ``columns`` of the next one by falling doc_id as ``next_<column>``; the first follows the last.

    Ids are dealt into ranges of about equal size. The document that begins a
    range is also sent to the end of the one before, so each range finds its
    neighbours alone. A missing id comes last; rows that share an id follow one another.
    """
    spark = documents.sparkSession
    ranges = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    doc = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    shares = [i / ranges for i in range(1, ranges)] or [1.0]
    found = documents.agg(F.percentile_approx(doc, shares, 100 * ranges).alias("ids"), F.max(doc).alias("last")).first()
    # Every range begins with its largest id.
    heads = np.array(sorted({*(found["ids"] or ()), found["last"] or 0}, reverse=True), np.int64)
    step = math.isqrt(len(heads)) + 1
    group = F.size(F.filter(F.lit(heads[::step]), lambda head: head >= doc)) - 1
    place = F.size(F.filter(F.slice(F.lit(heads), group * step + 1, step), lambda head: head >= doc))
    at = group * step + place
    begins = F.array_contains(F.lit(heads), doc)
    dealt = documents.withColumn("_range", at).withColumn("_ranges", F.when(begins, F.array(
        F.col("_range"), F.when(F.col("_range") == 1, len(heads)).otherwise(F.col("_range") - 1))).otherwise(F.array("_range"))) \
        .select(*documents.columns, F.posexplode("_ranges").alias("_copy", "_range"))
    follow = Window.partitionBy("_range").orderBy("_copy", F.col("doc_id").desc_nulls_last(), *columns)
    return dealt.select("*", *[F.lead(c).over(follow).alias(f"next_{c}") for c in columns]).where("_copy = 0").drop("_copy", "_range")


def edited_fingerprints(documents: DataFrame, ranges: int | None = None) -> DataFrame:
    """How fingerprints follow an edit: the last third of each text gives way to the beginning of the next document.

    Per document: doc_id, n_chars, edited, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited text and to the next
    document). A null text counts as an empty one; a document alone is its own next one.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("fingerprint", fingerprint(F.col("text")))
    cut = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.length("text") - cut), F.substr("next_text", F.lit(1), cut))
    return with_next_document(rows, ["text", "fingerprint"], ranges) \
        .select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint") \
        .withColumn("edited_fingerprint", fingerprint(F.col("edited"))) \
        .select("doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint",
                likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    found = edited_fingerprints(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), *found.columns[3:])
