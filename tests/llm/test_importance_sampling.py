"""Importance resampling against the plain definition on texts made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from martforge.llm.importance_sampling import draw_like, rank_highest

SCHEMA = "doc_id long, text string, rank string, score int"


def features(text, longest):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def plain_draw(docs, target, percent, longest=1):
    s, t = (Counter(b for text in texts for b in features(text, longest)[1]) for texts in ([d[1] for d in docs], target))
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000))))
    rows = []
    for doc_id, text in docs:
        words, buckets = features(text, longest)
        weight = sum(map(gain, buckets)) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(buckets), weight, score, words >= 20])
    order = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    ranks = {id(r): i + 1 for i, r in enumerate(order[:len(order) * percent // 100])}
    return [(*r[:4], ranks.get(id(r))) for r in rows]


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_the_definition(spark, longest):
    rng = random.Random(11)
    words = ["Alpha", "beta", "gamma-ray", "délta", "x1", "Omega", "日本", "of", "the"]
    docs = [(i, " ".join(rng.choice(words) for _ in range(rng.choice([3, 19, 20, 40, 90])))) for i in range(500)]
    docs += [(1000, None), (1001, ""), (1002, "...?!"), (None, "a text without an id " * 9), (1003, "long " * 40_000)]
    target = ["beta gamma of " * 9, None, ""]
    frame = spark.createDataFrame([(*d, "clash", 1) for d in docs], SCHEMA).repartition(7)
    found = draw_like(frame, spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string"),
                      percent=30, longest_run=longest, segments=9).collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain_draw(docs, target, 30, longest), key=str)


def test_ranks_are_exact_with_one_score_for_most_rows(spark):
    rows = [(i % 700 if i % 5 else None, 20, 20, 0, 7 if i % 3 else i) for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, n_words long, n_features long, weight long, score long").repartition(6)
    ranked = sorted((r for r in rank_highest(frame, "n_words > 1", 90, segments=20).collect() if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, 2701))
    key = lambda r: (-r[4], math.inf if r[0] is None else r[0])
    assert [key(r) for r in ranked] == sorted(map(key, rows))[:2700]


def test_empty_tables(spark):
    none, item = spark.createDataFrame([], SCHEMA), "item_id long, text string"
    one = spark.createDataFrame([(1, "word " * 25, "", 0)], SCHEMA)
    assert draw_like(none, spark.createDataFrame([], item)).collect() == []
    assert [r["rank"] for r in draw_like(one, spark.createDataFrame([], item), percent=100).collect()] == [1]
