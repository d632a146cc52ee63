"""Fill-in-middle texts against the plain definition with regular expressions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from martforge.llm.fill_in_middle import Units, WaveletMatrix, fill_in_middle, original_text

SCHEMA = "doc_id long, text string, form string, n int"
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_form(doc_id, text):
    """(n, form, prefix, middle, output) of a text, straight from the definition."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_ranks_equal_plain_counts():
    rng = np.random.default_rng(3)
    for size in (0, 1, 63, 64, 65, 500):
        symbols = rng.integers(0, 4, size).astype(np.uint8)
        matrix = WaveletMatrix(symbols, 2)
        for end in {0, size // 2, size}:
            assert [matrix.rank(c, end) for c in range(4)] == [int((symbols[:end] == c).sum()) for c in range(4)]


def test_units_of_a_text():
    text = " \tÉa b c\n\nxyz 日本  "
    units, ends = Units(text.encode()), np.cumsum([len(u) for u in UNIT.findall(text)])
    assert units.ended(units.size) == len(ends)
    assert [units.end_of(k) for k in range(len(ends) + 1)] == [0, *ends]


def test_forms_and_round_trip(spark):
    rng = random.Random(13)
    parts = ["a", "word", "É", "日本", " ", "  ", "\n", "\t", " ", "<", "<S", "S>", ">", "😀"]
    texts = ["", None, " ", "x", "has <M> inside", "end ", "<" * 9, "long words " * 30_000] \
        + ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(400)]
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)] + [(None, "no id at all", None, None), (9, texts[9], "again", 1)]
    found = fill_in_middle(spark.createDataFrame(rows, SCHEMA).repartition(3)).withColumn("restored", original_text()).collect()
    key = lambda row: (row[0] is None, row[0])
    assert sorted((tuple(r)[:6] for r in found), key=key) == sorted(((i, *plain_form(i, t)) for i, t, *_ in rows), key=key)
    texts_by_id = {i: t or "" for i, t, *_ in rows}
    assert all(r["restored"] == texts_by_id[r["doc_id"]] for r in found)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).collect() == []
