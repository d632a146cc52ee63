"""Documents drawn by how much they resemble a target text collection.

Words are counted in hashed buckets, once over the corpus and once over the
target. An array with one gain for each bucket then scores every document, and
noise that depends on its doc_id alone turns the highest scores into a sample
weighted by likeness.

Ranking all documents is a parallel sort by regular sampling. Each partition is
sorted where it lies; rows at regular distances in these runs give splitters
that cut all runs into segments of about equal size; equal segments meet in one
task and are merged; the sizes of the segments before give exact ranks. Only
segments with drawn documents travel.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm.decontamination import split_words
from martforge.llm.tables import pinned, read_table

LONGEST_RUN = 1  # words of a feature, at most
BUCKETS = 10_000
SEED = "2024"
LEAST_WORDS = 20
DRAWN_PERCENT = 10
# Sampled rows for each segment: more make the segments more equal.
SAMPLES = 32
_REMEMBERED = 1_000_000  # features whose bucket a task keeps in mind
_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33
_LAST_ID = (1 << 63) - 1  # missing ids come after all others


class _Buckets(dict):
    """The bucket of each feature, remembered from its last use."""

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        bucket = self[feature] = crc32(feature) % BUCKETS
        return bucket


_bucket_of = _Buckets()


def feature_buckets(text: bytes | None, longest_run: int = LONGEST_RUN) -> tuple[int, np.ndarray]:
    """The number of words of a UTF-8 text, and the bucket of each of its features."""
    words = split_words(text)
    found = list(map(_bucket_of.__getitem__, words))
    for n in range(2, longest_run + 1):
        found += [_bucket_of[b" ".join(words[i:i + n])] for i in range(len(words) - n + 1)]
    return len(words), np.array(found, np.int64)


def bucket_counts(texts: DataFrame, longest_run: int = LONGEST_RUN) -> np.ndarray:
    """Features of all texts in each bucket. Every task sends one row for each bucket at most."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                total += np.bincount(feature_buckets(text.as_py(), longest_run)[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's smoothed shares of the target and of the corpus."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def score_documents(documents: DataFrame, target: DataFrame, longest_run: int = LONGEST_RUN, seed: str = SEED) -> DataFrame:
    """Per document: doc_id, n_words, n_features, weight and score (weight plus the noise of its doc_id)."""
    shared = documents.sparkSession.sparkContext.broadcast(
        bucket_gains(bucket_counts(documents, longest_run), bucket_counts(target, longest_run)))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in batches:
            rows = []
            for text in batch.column(1).cast(pa.large_binary()):
                words, buckets = feature_buckets(text.as_py(), longest_run)
                rows.append((words, len(buckets), int(gains[buckets].sum()) // len(buckets) if len(buckets) else 0))
            numbers = [pa.array(x, pa.int64()) for x in (zip(*rows) if rows else ((), (), ()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *numbers], names=["doc_id", "n_words", "n_features", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long") \
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))


def rank_highest(scored: DataFrame, takes_part: str, percent: int = DRAWN_PERCENT, segments: int | None = None) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3... for the highest ``percent`` of the rows that take part, else null.

    Equal scores go by doc_id, a missing one last; rows equal in both are ranked in any order.
    """
    spark = scored.sparkSession
    segments = segments or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("score").desc(), F.coalesce("doc_id", F.lit(_LAST_ID))]
    runs = pinned(scored.withColumn("part", F.expr(takes_part)).sortWithinPartitions(F.col("part").desc(), *order)
                  .withColumn("row", F.monotonically_increasing_id()))
    taking_part = runs.where("part").count()
    wanted = taking_part * percent // 100

    # At most one row more than ``segments * SAMPLES`` for each run reaches the driver. Runs start at different places.
    distance = max(1, taking_part // (segments * SAMPLES))
    place = F.col("row").bitwiseAND((1 << _POSITION_BITS) - 1) + F.shiftright("row", _POSITION_BITS) * 7919
    sample = sorted((-r["score"], _LAST_ID if r["doc_id"] is None else r["doc_id"], r["row"])
                    for r in runs.where("part").where(place % distance == 0).select("score", "doc_id", "row").collect())
    splitters = np.array([sample[len(sample) * i // segments] for i in range(1, segments)] if sample else [], np.int64).reshape(-1, 3)
    cut = runs.mapInArrow(_segments(splitters), "doc_id long, n_words long, n_features long, weight long, score long, "
                                                "part boolean, row long, segment int")

    sizes = {r["segment"]: r["count"] for r in cut.where("part").groupBy("segment").count().collect()}
    before, offsets = 0, []
    for segment in sorted(sizes):
        if before < wanted:
            offsets.append((segment, before))
        before += sizes[segment]
    last = offsets[-1][0] if offsets else -1
    merged = Window.partitionBy("segment").orderBy(*order, "row")
    drawn = cut.where("part").where(F.col("segment") <= last) \
        .join(F.broadcast(spark.createDataFrame(offsets, "segment int, before long")), "segment") \
        .withColumn("rank", F.col("before") + F.row_number().over(merged)) \
        .withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    others = cut.where(~F.col("part") | (F.col("segment") > last)).withColumn("rank", F.lit(None).cast("long"))
    columns = [*scored.columns, "rank"]
    return drawn.select(*columns).union(others.select(*columns))


def _segments(splitters: np.ndarray):
    """Adds to each row how many splitters stand before it."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score, doc_id, row = (batch.column(c).fill_null(_LAST_ID).to_numpy() for c in ("score", "doc_id", "row"))
            found = np.searchsorted(splitters[:, 0], -score)
            while len(splitters):
                at = splitters[np.minimum(found, len(splitters) - 1)]
                later = (doc_id > at[:, 1]) | (doc_id == at[:, 1]) & (row > at[:, 2])
                beyond = (found < len(splitters)) & (at[:, 0] == -score) & later
                if not beyond.any():
                    break
                found += beyond
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int32())], names=[*batch.schema.names, "segment"])
    return cut


def draw_like(documents: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
              longest_run: int = LONGEST_RUN, seed: str = SEED, segments: int | None = None) -> DataFrame:
    """Per document: doc_id, n_features, weight, score and rank; a null rank marks those not drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn.
    A null or empty text has no features and weight 0; a null doc_id draws its
    noise as an empty id. Repeated rows are each ranked; an empty table gives an
    empty result; with an empty target all words count alike but for their
    frequency. Other columns are ignored.
    """
    scored = score_documents(documents, target, longest_run, seed)
    return rank_highest(scored, f"n_words >= {least_words}", percent, segments).select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark, and its rank among the drawn tenth."""
    return draw_like(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
