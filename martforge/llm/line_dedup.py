"""Removing lines that occur, exactly or nearly, earlier in the corpus.

Exact repeats are found by an aggregation over line hashes. What remains is an
edit-distance self-join by segment partition: a line cut into ``edits`` + 1
segments keeps at least one of them whole after ``edits`` changes. So each line
is filed under its own segments and under those of its substrings that could be
a segment of an equally long or slightly shorter line. Lines that share a key
are compared with a banded bit-parallel edit distance. Keys shared by many
lines are cut into blocks, each pair of blocks a unit of work of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from martforge.llm.tables import read_table, with_rest, without_rest

EDITS = 2
# Shorter lines go only if they repeat exactly: two changes can make another word of them.
SHORTEST = 20
# Lines of one key compared with each other in one unit of work.
BLOCK_LINES = 500

# A doc_id may occur with several texts, so a line is known by its number and its hash together.
_LINE = "doc_id long, line int, line_hash long"


def repeated_lines(documents: DataFrame, edits: int = EDITS, shortest: int = SHORTEST,
                   block_lines: int = BLOCK_LINES) -> DataFrame:
    """Per document: doc_id, text without repeated lines, n_lines, n_removed, and ``rest``, its other columns.

    A line is a repeat if a line within ``edits`` character changes of it comes
    earlier, by doc_id and then by position. Outer white space doesn't count.
    Lines of fewer than ``shortest`` characters are repeats only of equal ones,
    and blank lines, which hold no text, stay. A null text stays
    null and has no lines; documents without a doc_id have no place in the
    order, so they stay whole and make nothing a repeat. Repeated rows are alike.
    """
    texts = with_rest(documents)
    lines = documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(_line_hashes, _LINE)
    first = lines.groupBy("line_hash").agg(F.min(F.struct("doc_id", "line")).alias("first"))
    exact = _by_document(lines.join(first, "line_hash").where(F.struct("doc_id", "line") > F.col("first")))

    # Only first occurrences are left, so a key met twice belongs to different lines.
    keys = texts.join(exact, "doc_id", "left").mapInArrow(_segment_keys(edits, shortest), "doc_id long, line int, key long")
    shared = keys.withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("members > 1")
    met = shared.groupBy("doc_id") \
        .agg(F.collect_list(F.struct("line", "key", "members")).alias("lines"))
    near = _similar_lines(texts.join(met, "doc_id", "left"), edits, block_lines)

    removed = exact.union(near).groupBy("doc_id").agg(F.flatten(F.collect_list("lines")).alias("lines"))
    schema = StructType([texts.schema["doc_id"], texts.schema["text"], texts.schema["rest"]]) \
        .add("n_lines", IntegerType()).add("n_removed", IntegerType())
    return texts.join(removed, "doc_id", "left").mapInArrow(_remove_lines, schema)


def _by_document(lines: DataFrame) -> DataFrame:
    return lines.groupBy("doc_id").agg(F.collect_set(F.struct("line", "line_hash")).alias("lines"))


def _similar_lines(texts: DataFrame, edits: int, block_lines: int) -> DataFrame:
    """The lines, by document, for which an earlier line with a common key is within ``edits`` changes.

    ``lines`` of ``texts`` has the line numbers to compare, each with a key and the number of lines that share it.
    """
    blocks = F.ceil(F.col("members") / block_lines).cast("int")
    units = (
        texts.mapInArrow(_line_contents, "key long, members long, doc_id long, line int, content string")
        .withColumn("block", F.pmod(F.xxhash64("doc_id", "line"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block",
                "doc_id", "line", "content")
        .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "doc_id", "line")
    )
    return _by_document(units.mapInArrow(_comparer(edits), _LINE))


def _line_hash(line: str) -> int:
    return xxhash.xxh64_intdigest(line.encode()) - (1 << 63)


def _line_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64()))],
                                      names=["doc_id", "line", "line_hash"])


def _line_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _line_batch([
            (doc, number, _line_hash(line))
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
            for number, line in enumerate(map(str.strip, (text or "").split("\n"))) if line])


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """(start, end) of the ``edits`` + 1 segments of a line, the longer ones last."""
    count = edits + 1
    bounds = [i * (length // count) + max(0, i - count + length % count) for i in range(count + 1)]
    return list(zip(bounds, bounds[1:]))


@lru_cache(maxsize=10_000)
def _key_places(n: int, edits: int) -> list[tuple[int, int, int]]:
    """(start, end, seed) of each substring that a line of ``n`` characters is filed under."""
    places = []
    for length in range(max(edits + 1, n - edits), n + 1):
        longer = n - length
        for i, (start, end) in enumerate(segments(length, edits)):
            # Changes before the segment shift it by i at most, those behind it by the rest.
            low = max(start - i, start + longer - (edits - i), 0)
            high = min(start + i, start + longer + (edits - i), n - (end - start))
            places += [(at, at + end - start, length * (edits + 1) + i) for at in range(low, high + 1)]
    return places


def segment_keys(line: str, edits: int) -> set[int]:
    """Hashes under which ``line`` meets every line of its own or a smaller length within ``edits`` changes.

    They keep 48 bits: rows get smaller, and a chance match only costs a comparison.
    """
    digest, places = xxhash.xxh64_intdigest, _key_places(len(line), edits)
    if line.isascii():
        data = line.encode()
        return {digest(data[start:end], seed) >> 16 for start, end, seed in places}
    return {digest(line[start:end].encode(), seed) >> 16 for start, end, seed in places}


def _segment_keys(edits: int, shortest: int):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, numbers, keys = [], [], []
            for doc, text, repeats in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "lines"))):
                repeats = _places(repeats)
                for number, line in enumerate((text or "").split("\n") if doc is not None else ()):
                    line = line.strip()
                    if len(line) >= shortest and not (number in repeats and _line_hash(line) in repeats[number]):
                        found = segment_keys(line, edits)
                        docs += [doc] * len(found)
                        numbers += [number] * len(found)
                        keys += found
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(numbers, pa.int32()), pa.array(keys, pa.int64())],
                                             names=["doc_id", "line", "key"])
    return find


def _places(lines: list[dict] | None) -> dict[int, set[int]]:
    """Hashes of the listed lines by line number."""
    found: dict[int, set[int]] = {}
    for place in lines or ():
        found.setdefault(place["line"], set()).add(place["line_hash"])
    return found


def _line_contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, wanted in zip(*(batch.column(c) for c in ("doc_id", "text", "lines"))):
            if wanted.is_valid:
                doc, lines = doc.as_py(), (text.as_py() or "").split("\n")
                rows += [(w["key"], w["members"], doc, w["line"], lines[w["line"]].strip())
                         for w in wanted.as_py() if w["line"] < len(lines)]
        columns = list(zip(*rows)) or [()] * 5
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         names=["key", "members", "doc_id", "line", "content"])


def _comparer(edits: int):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, rows = None, []
        for batch in batches:
            found = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[:3] != unit:
                    found += later_repeats(rows, edits)
                    unit, rows = row[:3], []
                rows.append(row)
            yield _line_batch(found)
        yield _line_batch(later_repeats(rows, edits))
    return compare


def later_repeats(rows: list[tuple], edits: int) -> list[tuple]:
    """(doc_id, line, line_hash) of lines with a similar earlier one in the same unit of work.

    ``rows`` are (key, low, high, block, doc_id, line, content) in corpus
    order. With two different blocks only pairs across them count.
    """
    found = []
    for i, (_, low, high, block, doc, line, content) in enumerate(rows):
        for _, _, _, other, *earlier, before in rows[:i]:
            if (low == high or other != block) and earlier != [doc, line] and banded_distance(before, content, edits) <= edits:
                found.append((doc, line, _line_hash(content)))
                break
    return found


def _remove_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, removals = [], [], []
        for text, removed in zip(batch.column("text").to_pylist(), batch.column("lines").to_pylist()):
            lines, gone = text.split("\n") if text is not None else [], _places(removed)
            gone = {i for i, hashes in gone.items() if i < len(lines) and _line_hash(lines[i].strip()) in hashes}
            texts.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text)
            counts.append(len(lines))
            removals.append(len(gone))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), batch.column("rest"), pa.array(counts, pa.int32()),
             pa.array(removals, pa.int32())], names=["doc_id", "text", "rest", "n_lines", "n_removed"])


def banded_distance(a: str, b: str, most: int) -> int:
    """The edit distance of two texts, or ``most`` + 1 if it is larger.

    Equal beginnings and ends are cut off first. ``reached[e]`` then has a bit
    for each diagonal of the band that ``e`` changes can reach.
    """
    if abs(len(a) - len(b)) > most:
        return most + 1
    start, step = 0, 1 << max(len(a), len(b)).bit_length()
    while step:
        if start + step <= min(len(a), len(b)) and a[start:start + step] == b[start:start + step]:
            start += step
        step >>= 1
    a, b = a[start:], b[start:]
    end, step = 0, 1 << max(len(a), len(b), 1).bit_length()
    while step:
        more = end + step
        if more <= min(len(a), len(b)) and a[len(a) - more:len(a) - end] == b[len(b) - more:len(b) - end]:
            end = more
        step >>= 1
    a, b = a[:len(a) - end], b[:len(b) - end]

    places: dict[str, int] = {}
    for j, char in enumerate(b):
        places[char] = places.get(char, 0) | 1 << j + most
    band = (1 << 2 * most + 1) - 1
    reached = [(1 << min(e, len(b)) + 1) - 1 << most & band for e in range(most + 1)]
    for i, char in enumerate(a):
        same = places.get(char, 0) >> i
        inside = band if i + 1 + most <= len(b) else (1 << max(0, len(b) - i + most)) - 1
        before, below = 0, 0
        for e, now in enumerate(reached):
            after = now & same
            if e:
                after |= before | before >> 1 | below << 1
            before, below = now, after & band & inside
            reached[e] = below
        if not any(reached):
            return most + 1
    at = len(b) - len(a) + most
    return next((e for e, bits in enumerate(reached) if bits >> at & 1), most + 1)


def without_repeated_lines(documents: DataFrame, **options) -> DataFrame:
    """``documents`` with repeated lines removed from their texts (see ``repeated_lines``).

    Documents that lose all their text go; those that had none stay.
    """
    left = repeated_lines(documents, **options).where("n_removed = 0 or text rlike '\\\\S'")
    return without_rest(left, documents.columns)


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that earlier ones hold, and how many those were."""
    return repeated_lines(read_table(spark, folder, "documents")).select("doc_id", "n_lines", "n_removed", "text")
