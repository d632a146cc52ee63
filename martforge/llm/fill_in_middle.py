"""Fill-in-middle training texts: each text cut twice, with its middle moved to the end.

A cut falls between units, a unit being a word with the white space before it.
Every byte of a text belongs to one of four classes: first or further byte of a
character, inside a unit or at its end. A wavelet matrix over the classes
answers how many bytes of a class stand before a position; together these ranks
count units and characters, and bisection on the units finds both cuts.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.tables import read_table

SEED = "42"
# Percentage of texts that are cut, and of these the percentage that begins with the suffix.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 50, 80
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Bits of a byte's class.
_FURTHER, _LAST = 1, 2
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class WaveletMatrix:
    """A sequence of small symbols that counts any of them before any position in constant time.

    One bit plane for each bit of a symbol, highest first; before the next plane
    all symbols with a 0 move in front of those with a 1, in their order.
    """

    def __init__(self, symbols: np.ndarray, bits: int):
        self.planes = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.zeros(len(ones) // 64 + 1, np.uint64)
            packed.view(np.uint8)[:(len(ones) + 7) // 8] = np.packbits(ones, bitorder="little")
            before = np.zeros(len(packed) + 1, np.int64)
            np.cumsum(np.bitwise_count(packed), out=before[1:])
            self.planes.append((bit, packed, before, len(ones) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, end: int) -> int:
        """How often ``symbol`` stands in the first ``end`` places."""
        start = 0
        for bit, packed, before, zeros in self.planes:
            ones = [int(before[i >> 6]) + (int(packed[i >> 6]) & (1 << (i & 63)) - 1).bit_count() for i in (start, end)]
            start, end = (zeros + n for n in ones) if symbol >> bit & 1 else (start - ones[0], end - ones[1])
        return end - start


class Units:
    """The units of a UTF-8 text, counted and located through its byte classes."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        space = _SPACE[data]
        last = np.ones(len(data), bool)
        np.logical_and(~space[:-1], space[1:], out=last[:-1])
        self.size = len(data)
        self.classes = WaveletMatrix(((data & 0xC0) == 0x80) * np.uint8(_FURTHER) + last * np.uint8(_LAST), 2)

    def ended(self, position: int) -> int:
        """Units that end in the first ``position`` bytes."""
        return self.classes.rank(_LAST, position) + self.classes.rank(_LAST | _FURTHER, position)

    def characters(self, position: int) -> int:
        return self.classes.rank(0, position) + self.classes.rank(_LAST, position)

    def end_of(self, units: int) -> int:
        """Characters of the first ``units`` units."""
        return self.characters(bisect_left(range(self.size), units, key=self.ended))


def _cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Units of each text, and the characters before and between its cuts, drawn by ``first`` and ``second``."""
    found = []
    for value, *draws in zip(text.cast(pa.large_binary()), first.to_pylist(), second.to_pylist()):
        units = Units(value.as_py())
        n = units.ended(units.size)
        if draws[0] is None:
            found.append((n, None, None))
            continue
        start, end = (units.end_of(k) for k in sorted(draw % (n + 1) for draw in draws))
        found.append((n, start, end - start))
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (zip(*found) if found else ((), (), ()))],
                                      names=["n", "prefix_chars", "middle_chars"])


def fill_in_middle(documents: DataFrame, seed: str = SEED, cut_percent: int = CUT_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Per document: doc_id, n (units), form, prefix_chars, middle_chars, output.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``. A hash of ``seed`` and doc_id decides on the form and
    the cuts, so a document is always treated alike. Empty texts and those that
    hold a marker stay plain. A null text counts as an empty one and a null
    doc_id as an empty id. Repeated rows are alike; other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    text = F.col("text")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = F.when((text == "") | marked | (draw[2] % 100 >= cut_percent), "plain") \
        .when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = F.col("form") != "plain"
    cuts = F.arrow_udf(_cuts, "n long, prefix_chars long, middle_chars long")
    found = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("form", form).withColumn("cuts", cuts("text", F.when(cut, draw[0]), F.when(cut, draw[1]))) \
        .select("doc_id", "text", "form", "cuts.*")
    start, length = F.col("prefix_chars").cast("int"), F.col("middle_chars").cast("int")
    prefix, middle = F.substr("text", F.lit(1), start), F.substr("text", start + 1, length)
    suffix = F.substr("text", start + length + 1)
    output = F.when(~cut, text) \
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)) \
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", output.alias("output"))


def original_text(output: str = "output", form: str = "form") -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(F.col(form) == "plain", F.col(output)) \
        .when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))


def fill_in_middle_report(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of every document's training text, and of the text restored from it."""
    return fill_in_middle(read_table(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(), 256).alias("restored_sha256"))
