"""Repeated lines against a plain comparison of every pair of lines."""

from __future__ import annotations

import random

import pytest

from martforge.llm.line_dedup import banded_distance, repeated_lines, segment_keys, segments, without_repeated_lines

SCHEMA = "rest string, doc_id long, line int, text string, lines string"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars) + 1)
        kind = rng.randrange(3)
        if kind == 0 or at == len(chars):
            chars.insert(at, rng.choice("abé"))
        elif kind == 1:
            del chars[at]
        else:
            chars[at] = rng.choice("abé")
    return "".join(chars)


def test_banded_distance_equals_the_full_table():
    rng = random.Random(11)
    for _ in range(3000):
        a = "".join(rng.choice("abé") for _ in range(rng.randrange(0, 12)))
        b = changed(rng, a, rng.randrange(0, 5)) if rng.random() < 0.7 else "".join(rng.choice("ab") for _ in range(rng.randrange(12)))
        for most in (0, 1, 2, 3):
            assert banded_distance(a, b, most) == min(distance(a, b), most + 1), (a, b, most)


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_similar_lines_share_a_key(edits):
    rng = random.Random(edits)
    for _ in range(1500):
        line = "".join(rng.choice("abcd") for _ in range(rng.randrange(8, 40)))
        other = changed(rng, line, rng.randrange(0, edits + 1))
        assert segment_keys(line, edits) & segment_keys(other, edits), (line, other)
    assert [b - a for a, b in segments(11, 2)] == [3, 4, 4]


def plain(rows, edits, shortest):
    """What stays of each text; rows have distinct ids."""
    earlier, seen, out = [], set(), {}
    for doc, text in sorted(rows):
        kept = []
        for line in (text or "").split("\n"):
            own = line.strip()
            if len(own) < shortest:
                if own not in seen:
                    kept.append(line)
                seen |= {own} - {""}
                continue
            if not any(distance(own, x) <= edits for x in earlier if abs(len(x) - len(own)) <= edits):
                kept.append(line)
            earlier.append(own)
        out[doc] = None if text is None else "\n".join(kept)
    return out


@pytest.mark.parametrize("block_lines", [500, 3])
def test_equals_plain_removal(spark, block_lines):
    rng = random.Random(5)
    lines = ["".join(rng.choice("abcdefgé ") for _ in range(rng.randrange(12, 60))) for _ in range(60)]
    lines += [f"This template line has the number {i:03d} in it" for i in range(40)]
    texts = ["\n".join(changed(rng, rng.choice(lines), rng.choice([0, 0, 1, 2, 3])) for _ in range(rng.randrange(1, 6)))
             for _ in range(60)] + [None, "", "\n\n", "x" * 1_000, "x" * 999 + "\n" + "y" * 30, " " + lines[0] + "\t"]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    frame = spark.createDataFrame([("r%d" % i, i, 0, t, None) for i, t in rows], SCHEMA)
    found = without_repeated_lines(frame, shortest=15, block_lines=block_lines)
    assert found.columns == frame.columns
    found = found.collect()
    assert all(r["rest"] == "r%d" % r["doc_id"] for r in found)
    texts = dict(rows)
    want = {i: t for i, t in plain(rows, 2, 15).items() if t == texts[i] or t.strip()}
    assert len(want) < len(rows) and {r["doc_id"]: r["text"] for r in found} == want


def test_counts_repeated_rows_and_missing_ids(spark):
    line = "a line that is long enough to count"
    rows = [(1, f"{line}\nshort"), (1, f"{line}\nshort"), (1, f"other text\n{line}"), (2, f"{line}!\nshort"), (None, line)]
    frame = spark.createDataFrame([("", i, 0, t, "") for i, t in rows], SCHEMA)
    found = sorted(((r["doc_id"], r["n_lines"], r["n_removed"]) for r in repeated_lines(frame).collect()), key=str)
    assert [x for x in found if x[0] != 1] == [(2, 2, 2), (None, 1, 0)]
    assert [x for x in found if x[0] == 1] in ([(1, 2, 0), (1, 2, 0), (1, 2, 1)], [(1, 2, 0), (1, 2, 1), (1, 2, 1)])


def test_short_lines_go_only_if_equal(spark):
    rows = [(1, "Read on.\n\nfirst text"), (2, " Read on.\n\nRead in.\n-"), (3, "-\nlast text\nRead on.")]
    found = repeated_lines(spark.createDataFrame([("", i, 0, t, "") for i, t in rows], SCHEMA)).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {1: rows[0][1], 2: "\nRead in.\n-", 3: "last text"}


def test_empty_table(spark):
    assert without_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_segments_of_a_line_are_hashed_once(spark):
    plan = repeated_lines(spark.createDataFrame([(1, "a line")], "doc_id long, text string"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow find(") == 1
