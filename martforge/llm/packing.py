"""Packing documents into training sequences of fixed length by conflict-constrained best fit.

No two documents of one source, and no two of one duplicate cluster, share a
sequence. Documents are dealt at random to cells of bounded size, and each cell
is packed on its own, the longest documents first. A document goes to the
sequence with the least room that is enough for it; if a sequence holds a
conflicting document, the search continues with the next larger room.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.tables import read_table

# Words in a sequence, and one more for the separator behind each document.
CAPACITY = 1024
SEPARATOR = 1
# Documents packed together; one cell leaves only its last few sequences partly filled.
CELL_DOCUMENTS = 4000

PACKED = "doc_id long, piece int, start long, length int, cell int, sequence int, offset int"


class OpenSequences:
    """Sequences by the room left in them, with the sources and clusters each one holds as bitmaps."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_room: dict[int, list[int]] = {}
        self.rooms = 0  # bit r is set while a sequence has room r
        self.holds: list[int] = []

    def place(self, length: int, marks: int) -> tuple[int, int]:
        """(sequence, offset) for a document of ``length`` words whose source and cluster bits are ``marks``."""
        larger = self.rooms >> length
        room = length - 1
        while larger:
            step = (larger & -larger).bit_length()
            room += step
            for at, sequence in enumerate(self.by_room[room]):
                if not self.holds[sequence] & marks:
                    del self.by_room[room][at]
                    if not self.by_room[room]:
                        self.rooms &= ~(1 << room)
                    return self._put(sequence, room, length, marks)
            larger >>= step
        self.holds.append(0)
        return self._put(len(self.holds) - 1, self.capacity, length, marks)

    def _put(self, sequence: int, room: int, length: int, marks: int) -> tuple[int, int]:
        self.holds[sequence] |= marks
        left = room - length
        if left:
            self.by_room.setdefault(left, []).append(sequence)
            self.rooms |= 1 << left
        return sequence, self.capacity - room


def pack_cell(lengths: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int]]:
    """(sequence, offset) of each document. Only sources and clusters that recur in the cell need a bit."""
    bits: dict = {}
    for kind, values in (("source", sources), ("cluster", clusters)):
        for value, times in Counter(values).items():
            if times > 1 and value is not None:
                bits[kind, value] = 1 << len(bits)
    marks = [bits.get(("source", s), 0) | bits.get(("cluster", c), 0) for s, c in zip(sources, clusters)]
    sequences = OpenSequences(capacity)
    places: list = [None] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        places[i] = sequences.place(lengths[i], marks[i])
    return places


def pack_documents(documents: DataFrame, capacity: int = CAPACITY, cell_documents: int = CELL_DOCUMENTS) -> DataFrame:
    """Where each document goes: doc_id, piece, start, length, cell, sequence, offset.

    A sequence is known by ``cell`` and ``sequence``. ``start`` and ``length``
    give the words of the document in this piece, ``offset`` its place in the
    sequence; one separator follows each piece. A document longer than a
    sequence fills whole ones of its own and its rest is packed like any other;
    so nothing is cut off. Null and empty texts take one separator. Unknown
    sources never conflict, nor do texts without words. Repeated rows are
    packed apart; an empty table packs to nothing.
    """
    if capacity <= SEPARATOR:
        raise ValueError("a sequence needs room for at least one word and its separator")
    sized = documents.select("doc_id", F.col("source").cast("string").alias("source"), "text") \
        .mapInArrow(_word_counts, "doc_id long, source string, words long, cluster long")
    cells = max(1, -(-documents.count() // cell_documents))
    # Random rather than by key: no source, cluster or repeated id can fill a cell. The seed deals the rows of a
    # stored table alike whenever a task is repeated.
    dealt = sized.withColumn("cell", F.floor(F.rand(seed=1) * cells).cast("int"))
    return dealt.groupBy("cell").applyInPandas(_packer(capacity), PACKED)


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each text, and a hash shared by texts with the same words in any case and spacing (null if none)."""
    for batch in batches:
        counts, clusters = [], []
        for text in batch.column("text"):
            words = (text.as_py() or "").lower().split()
            counts.append(len(words))
            clusters.append(xxhash.xxh64_intdigest(" ".join(words).encode()) - (1 << 63) if words else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("source"), pa.array(counts, pa.int64()), pa.array(clusters, pa.int64())],
            names=["doc_id", "source", "words", "cluster"])


def _packer(capacity: int):
    room = capacity - SEPARATOR

    def pack(cell: pd.DataFrame) -> pd.DataFrame:
        # A fixed order makes a repeated task pack alike.
        cell = cell.sort_values(["doc_id", "cluster", "source"], kind="stable", ignore_index=True)
        full = [max(0, (int(n) - 1) // room) for n in cell["words"]]
        rests = [int(n) - f * room for n, f in zip(cell["words"], full)]
        sources, clusters = (cell[c].astype(object).where(cell[c].notna(), None) for c in ("source", "cluster"))
        places = pack_cell([n + SEPARATOR for n in rests], sources, clusters, capacity)
        rows, following = [], max(s for s, _ in places) + 1
        for doc, pieces, rest, number, (sequence, offset) in zip(cell["doc_id"], full, rests, cell["cell"], places):
            doc = None if pd.isna(doc) else int(doc)
            for piece in range(pieces):
                rows.append((doc, piece, piece * room, room, number, following, 0))
                following += 1
            rows.append((doc, pieces, pieces * room, rest, number, sequence, offset))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in PACKED.split(", ")]).astype({"doc_id": "Int64"})
    return pack


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document, or of each of its pieces, in sequences of 1,024 words."""
    return pack_documents(read_table(spark, folder, "documents"))
