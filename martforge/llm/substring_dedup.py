"""Removing word passages that an earlier document already holds.

The repeated text of a corpus forms a graph whose edges are runs of ``span``
consecutive words. Edges found in one document only never matter, so three
steps keep the graph small:

1. Neighbouring edges are compacted to paths, each known by its anchor: the
   smallest hash among the shorter word runs inside its edges. Equal edges
   always have equal anchors, so an aggregation over anchors and a join back
   find the paths that can repeat.
2. Only the edges of these paths are compared themselves; each gets its source,
   the first document it starts in.
3. Each document finds its repeated edges again in its own text. Edges that
   follow one another join up to spans, and the words under them go.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.tables import read_table
from martforge.llm.wordhash import WHITE_SPACE, ngram_hashes, word_hashes

SPAN = 13
# Words of the runs that anchors are chosen from: short enough for few anchors, long enough to be rare by chance.
ANCHOR = 6
_MOST_COUNTED = (1 << 15) - 1

def without_repeats(documents: DataFrame, span: int = SPAN) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and kept, its words without repeats, joined by spaces.

    Words are separated by white space and compared as they are. A word goes if
    any run of ``span`` words around it also starts in a document with a
    smaller doc_id; runs are judged on the input. A null or empty text has no
    words, texts shorter than ``span`` stay whole, and documents without a
    doc_id neither lose words nor cause others to. Repeated rows are alike.
    """
    texts = documents.select("doc_id", "text")
    keys = texts.select("doc_id", F.xxhash64("text").alias("text_hash"))
    groups = keys.where("doc_id is not null").groupBy("text_hash") \
        .agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    copies = keys.join(groups, "text_hash").groupBy("doc_id") \
        .agg(F.collect_set(F.struct("text_hash", "times", (F.col("doc_id") > F.col("first")).alias("copy"))).alias("copies"))

    anchors = texts.where("doc_id is not null").mapInArrow(_anchors(span), "doc_id long, anchor long")
    repeated = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # The 16 bits above the anchor say how many documents have it.
    counted = F.col("anchor") + F.shiftleft(F.least("n", F.lit(_MOST_COUNTED)), 48)
    paths = anchors.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_set(counted).alias("hashes"))

    edges = _with_hashes(texts, copies, paths).mapInArrow(_edges(span), "doc_id long, edge long")
    source = edges.groupBy("edge").agg(F.min("doc_id").alias("source"))
    removed = edges.join(source, "edge").where("source < doc_id") \
        .groupBy("doc_id").agg(F.collect_set("edge").alias("hashes"))
    return _with_hashes(texts, copies, removed) \
        .mapInArrow(_remove(span), "doc_id long, n_words long, n_removed long, kept string")


def _with_hashes(texts: DataFrame, copies: DataFrame, hashes: DataFrame) -> DataFrame:
    """doc_id, text, how many rows have this text, whether an earlier document does, and the document's ``hashes``."""
    own = F.get(F.filter("copies", lambda c: c["text_hash"] == F.xxhash64("text")), F.lit(0))
    return texts.join(copies.join(hashes, "doc_id", "full"), "doc_id", "left") \
        .select("doc_id", "text", F.coalesce(own["times"], F.lit(1)).alias("times"),
                F.coalesce(own["copy"], F.lit(False)).alias("copy"), "hashes")


def _anchors(span: int):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _hash_rows(batch, [np.unique(edge_anchors(word_hashes(_bytes(text), WHITE_SPACE), span))
                                     for text in batch.column("text")], "anchor")
    return find


def _hash_rows(batch: pa.RecordBatch, hashes: list[np.ndarray], name: str) -> pa.RecordBatch:
    """One row (doc_id, hash) for each hash of each row of ``batch``."""
    rows = np.repeat(np.arange(len(hashes)), [len(x) for x in hashes])
    values = np.concatenate([*hashes, np.empty(0, np.uint64)]).view(np.int64)
    return pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), pa.array(values)], names=["doc_id", name])


def _bytes(text: pa.Scalar) -> bytes:
    return (text.as_py() or "").encode()


def edge_anchors(words: np.ndarray, span: int) -> np.ndarray:
    """The anchor of each run of ``span`` words.

    It keeps 48 bits: rows get smaller, and a chance match only costs the comparison of some edges.
    """
    if len(words) < span:
        return np.empty(0, np.uint64)
    size = min(ANCHOR, span)
    runs = ngram_hashes(words, size)
    count = len(words) - span + 1
    smallest = runs[:count].copy()
    for i in range(1, span - size + 1):
        np.minimum(smallest, runs[i:i + count], out=smallest)
    return smallest >> np.uint64(16)


def _among(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions of the ``hashes`` that are in ``wanted``."""
    if not len(wanted) or not len(hashes):
        return np.empty(0, np.int64)
    known = np.sort(wanted.astype(np.int64).view(np.uint64))
    return np.flatnonzero(known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes)


def _edges(span: int):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = []
            for text, times, copy, anchors in zip(*(batch.column(c) for c in ("text", "times", "copy", "hashes"))):
                own = np.empty(0, np.uint64)
                # A copy's edges all start in its first document, which brings those that other texts may have too.
                if anchors.is_valid and not copy.as_py():
                    counted = anchors.values.to_numpy()
                    shared = counted[counted >> 48 > min(times.as_py(), _MOST_COUNTED - 1)] & (1 << 48) - 1
                    words = word_hashes(_bytes(text), WHITE_SPACE)
                    own = np.unique(ngram_hashes(words, span)[_among(edge_anchors(words, span), shared)])
                edges.append(own)
            yield _hash_rows(batch, edges, "edge")
    return find


def _remove(span: int):
    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, copy, edges in zip(*(batch.column(c) for c in ("text", "copy", "hashes"))):
                text = _bytes(text)
                words = text.translate(WHITE_SPACE).split()
                total.append(len(words))
                if copy.as_py() and len(words) >= span:
                    words = []
                elif edges.is_valid:
                    starts = _among(ngram_hashes(word_hashes(text, WHITE_SPACE), span), edges.values.to_numpy())
                    depth = np.zeros(len(words) + 1, np.int64)
                    depth[starts] += 1
                    depth[starts + span] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])
    return remove


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones, as a digest."""
    return without_repeats(read_table(spark, folder, "documents")) \
        .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
