"""Packing: nothing lost, no overlap, no conflict, and the tightest compatible sequence each time."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from martforge.llm.packing import OpenSequences, pack_cell, pack_documents

SCHEMA = "doc_id long, text string, source string, cell string, words int"


def plain_pack(lengths, marks, capacity):
    """Best fit by looking at every sequence."""
    room, holds, out = [], [], {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [(r, s) for s, r in enumerate(room) if r >= lengths[i] and not holds[s] & marks[i]]
        if fits:
            best = min(r for r, _ in fits)
        else:
            room.append(capacity)
            holds.append(set())
            best = capacity
        out[i] = best - lengths[i]
        s = next(s for s, r in enumerate(room) if r == best and not holds[s] & marks[i])
        room[s] -= lengths[i]
        holds[s] |= marks[i]
    return out, len(room)


def test_tightest_compatible_sequence():
    rng = random.Random(2)
    for _ in range(50):
        lengths = [rng.randrange(1, 50) for _ in range(60)]
        places = pack_cell(lengths, [None] * 60, [None] * 60, 60)
        left, count = plain_pack(lengths, [set()] * 60, 60)
        assert len({s for s, _ in places}) == count
        assert [60 - offset - n for n, (_, offset) in zip(lengths, places)] == [left[i] for i in range(60)]


def test_search_passes_over_conflicts():
    sequences = OpenSequences(10)
    assert sequences.place(7, 1) == (0, 0)
    assert sequences.place(6, 1) == (1, 0)
    assert sequences.place(3, 1) == (2, 0)  # room 3 and room 4 hold the same source
    assert sequences.place(3, 2) == (0, 7)
    assert sequences.place(3, 4) == (1, 6)


@pytest.mark.parametrize("cell_documents", [4000, 30])
def test_documents_are_packed_whole(spark, cell_documents):
    rng = random.Random(9)
    rows = [(i, " ".join(f"w{rng.randrange(9)}" for _ in range(rng.choice([0, 1, 5, 19, 20, 38, 39, 95]))),
             rng.choice(["hot", "hot", "a", "b", None]), "", 0) for i in range(150)]
    rows += [(200, None, "a", "", 0), (201, " \n", None, "", 0), (202, "Same Text here", "x1", "", 0),
             (203, "same  text HERE", "x2", "", 0), (203, "same  text HERE", "x2", "", 0), (None, "no id", "a", "", 0)]
    found = pack_documents(spark.createDataFrame(rows, SCHEMA), capacity=20, cell_documents=cell_documents).collect()

    pieces, held = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        held[r["cell"], r["sequence"]].append(r)
    for doc, text, *_ in rows:
        if doc != 203:
            assert sum(n for _, n in pieces[doc]) == len((text or "").split())
            assert sorted(pieces[doc]) == [(i * 19, n) for i, (_, n) in enumerate(sorted(pieces[doc]))]
    source = {r[0]: r[2] for r in rows}
    for members in held.values():
        spans = sorted((r["offset"], r["offset"] + r["length"] + 1) for r in members)
        assert spans[-1][1] <= 20 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
        sources = [source[r["doc_id"]] for r in members if source[r["doc_id"]]]
        assert len(sources) == len(set(sources))
        assert sum(r["doc_id"] in (202, 203) for r in members) <= 1


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA)).collect() == []
