"""Sharding by bytes: sizes, gapless slots, equal texts together, near-equal shards."""

from __future__ import annotations

import zlib
from collections import defaultdict

from martforge.llm.sharding import longest_first, shard_by_bytes

SCHEMA = "doc_id long, text string, shard string, size string, row int"


def test_longest_first_fills_the_least_loaded_shard():
    assert longest_first({"a": 5, "b": 4, "c": 3, "d": 3, "e": 3}, 2) == {"a": 0, "b": 1, "c": 1, "d": 0, "e": 1}


def test_shards_hold_whole_groups_and_gapless_slots(spark):
    texts = ["", None, "é" * 10, "same"] + ["same"] * 50 + [f"text {i} " * (i % 7 + 1) for i in range(300)]
    rows = [(i % 200, t, "x", None, i) for i, t in enumerate(texts)] + [(None, "no id", "x", None, 0)]
    found = shard_by_bytes(spark.createDataFrame(rows, SCHEMA).repartition(5), shards=4, bundles=64).collect()

    assert len(found) == len(rows)
    want = sorted((r[0] if r[0] is not None else -1, len((r[1] or "").encode()) + 8,
                   zlib.crc32((r[1] or "").encode())) for r in rows)
    assert sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["size"], r["text_crc32"]) for r in found) == want
    shards, groups, slots = defaultdict(int), defaultdict(set), defaultdict(list)
    for r in found:
        shards[r["shard"]] += r["size"]
        groups[r["text_crc32"]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    assert all(len(s) == 1 for s in groups.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(shards.values()) - min(shards.values()) < 0.1 * sum(shards.values()) / 4
    assert {(r["law"], r["grown_shard"]) for r in found} == {("bytes", None)}


def test_a_text_larger_than_a_shard_has_one_to_itself(spark):
    rows = [(i, "x" * 100, "", "", i) for i in range(100)] + [(i, f"text {i}", "", "", i) for i in range(100, 130)]
    found = shard_by_bytes(spark.createDataFrame(rows, SCHEMA), shards=3, bundles=16).collect()
    assert len({r["shard"] for r in found if r["doc_id"] < 100}) == 1
    assert {r["shard"] for r in found if r["doc_id"] < 100}.isdisjoint(r["shard"] for r in found if r["doc_id"] >= 100)


def test_empty_table(spark):
    assert shard_by_bytes(spark.createDataFrame([], SCHEMA)).collect() == []
