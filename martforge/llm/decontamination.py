"""Benchmark passages inside documents, found by Wu-Manber multi-pattern search.

The alphabet is words. Every run of ``window`` consecutive words of a test item
is a pattern (an item with fewer words is one pattern of its own length). For
the patterns of one length, a shift table says how far the search may jump
after seeing two neighbouring words; words that end no pattern are passed over
nine at a time. Where the jump is zero, the patterns that end in these two
words are compared word by word.

Test items travel to the tasks in blocks of bounded size, one pass over the
documents for each, so a benchmark of any size is searched in full.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.tables import read_table, with_rest, without_rest

WINDOW = 10
# Words of test items held by the Spark driver and each task at a time.
BLOCK_WORDS = 1_000_000

# Letters and digits stay (A-Z lower-cased), every byte of a non-ASCII character stays, the rest separates words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def split_words(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a UTF-8 text."""
    return text.translate(_WORD_BYTES).split() if text else []


class PassageIndex:
    """Shift tables and suffix buckets over the passages of test items."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW):
        owners: dict[tuple, set] = defaultdict(set)
        for item, words in items:
            length = min(window, len(words))
            for i in range(len(words) - length + 1 if length else 0):
                owners[tuple(words[i:i + length])].add(item)
        self.shifts: dict[int, dict] = {}
        self.buckets: dict[int, dict] = {}
        for passage, found in owners.items():
            m = len(passage)
            block = min(2, m)
            shift = self.shifts.setdefault(m, {})
            for end in range(block, m + 1):
                key = passage[end - block:end]
                shift[key] = min(shift.get(key, m), m - end)
            self.buckets.setdefault(m, {}).setdefault(passage[-block:], []).append((passage, tuple(found)))

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, int, tuple]]:
        """(start, end, items) of each passage of each length that occurs in ``words``."""
        n = len(words)
        for m, shift in self.shifts.items():
            block = min(2, m)
            far = m - block + 1
            buckets, at = self.buckets[m], m
            while at <= n:
                key = (words[at - 2], words[at - 1]) if block == 2 else (words[at - 1],)
                jump = shift.get(key, far)
                if jump:
                    at += jump
                    continue
                start = at - m
                for passage, items in buckets[key]:
                    if passage[0] == words[start] and passage == tuple(words[start:at]):
                        yield start, at, items
                        break
                at += 1


def benchmark_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items as (id, words), in lists of about ``block_words`` words."""
    block, size = [], 0
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    for row in items.toLocalIterator():
        words = split_words((row["text"] or "").encode())
        block.append((row["item"], words))
        size += len(words)
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per document: doc_id, text, ``rest`` (its other columns), n_words, and the passages found.

    ``starts`` and ``ends`` are word positions of merged hit ranges, ``items``
    the test items with a passage in the document. A null or empty text has no
    words; a null or empty item has no passage; an item without an id appears
    under the empty id. Repeated documents are each reported.
    """
    none = F.array().cast("array<int>")
    found = with_rest(documents).select("*", F.lit(0).cast("long").alias("n_words"), none.alias("starts"),
                                        none.alias("ends"), F.array().cast("array<string>").alias("items"))
    context = documents.sparkSession.sparkContext
    blocks = 0
    for block in benchmark_blocks(benchmark, block_words):
        found = found.mapInArrow(_scanner(context.broadcast(PassageIndex(block, window))), found.schema)
        blocks += 1
    return found if blocks else found.mapInArrow(_scanner(context.broadcast(PassageIndex([]))), found.schema)


def _scanner(shared):
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            counts, starts, ends, items = [], [], [], []
            earlier = zip(*(batch.column(c).to_pylist() for c in ("starts", "ends", "items")))
            for text, (s, e, names) in zip(batch.column(1).cast(pa.binary()), earlier):
                words = split_words(text.as_py())
                ranges, seen = list(zip(s, e)), set(names)
                for start, end, owners in index.occurrences(words):
                    ranges.append((start, end))
                    seen.update(owners)
                merged = merge_ranges(ranges)
                counts.append(len(words))
                starts.append([r[0] for r in merged])
                ends.append([r[1] for r in merged])
                items.append(sorted(seen))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(counts, pa.int64()), pa.array(starts, pa.list_(pa.int32())),
                 pa.array(ends, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
                names=batch.schema.names)
    return scan


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges in order, with those that touch or overlap joined."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def without_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``documents`` without those that hold a passage of ``benchmark`` (see ``find_passages``)."""
    return without_rest(find_passages(documents, benchmark, **options).where(F.size("starts") == 0), documents.columns)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words, words inside benchmark passages, and the items they come from."""
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    hit = F.aggregate(F.zip_with("starts", "ends", lambda s, e: (e - s).cast("long")), F.lit(0).cast("long"),
                      lambda total, n: total + n)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))
