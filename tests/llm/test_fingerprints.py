"""Order MinHash against a plain version that ranks all k-mers for every point, and the edits of neighbours."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from martforge.llm.fingerprints import document_fingerprints, edited_fingerprints, likeness

SCHEMA = "doc_id long, text string, fingerprint string, _range int"
MASK, PLACES = (1 << 64) - 1, (1 << 24) - 1


def chained(*values):
    seed = 42
    for value in values:
        data = value.encode() if isinstance(value, str) else (value & MASK).to_bytes(8, "little")
        seed = xxhash.xxh64_intdigest(data, seed)
    return seed


def plain_fingerprint(text):
    pieces = [chained(p) for p in re.findall(r"[^\x20\x09-\x0D]{1,4}", text or "")]
    seen, ring = Counter(), []
    for i in range(len(pieces)):
        key = chained(*pieces[max(0, i - 2):i + 1][::-1]) >> 24
        signed = key - (1 << 40) if key >> 39 else key
        number = seen[key]
        seen[key] += 1
        # The occurrence number is an int column, hashed as four bytes.
        value = key if not number else xxhash.xxh64_intdigest((number - 1).to_bytes(4, "little"), chained(signed)) >> 24
        ring.append((value, i))
    found = ""
    for point in range(0, 1 << 64, 1 << 58):
        # The ring begins at the lowest signed number.
        start = (point + (1 << 63)) & MASK
        nearest = sorted(ring, key=lambda x: ((x[0] << 24 | x[1]) - start) & MASK)[:2]
        if ring:
            members = sorted((nearest * 2)[:2], key=lambda x: x[1])
            found += f"{chained(*(value << 24 for value, _ in members)) & 0xFFFF:04x}"
    return found


def test_fingerprints_equal_the_plain_version(spark):
    rng = random.Random(12)
    words = ["a", "of", "Window", "élan", "日本語日本語", "x" * 30, "the", "\t", "\n "]
    texts = [None, "", " \n", "one", "a a a a a a a", "😀 " * 5] \
        + [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 120))) for _ in range(60)]
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)] + [(None, texts[9], None, None)]
    found = document_fingerprints(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(((i, plain_fingerprint(t)) for i, t, *_ in rows), key=str)


def test_likeness_follows_edits_and_order(spark):
    rng = random.Random(5)
    words = [f"{i:04x}" for i in range(3000)]
    halves = words[1500:] + words[:1500]
    shuffled = rng.sample(words, len(words))
    edited = [w if rng.random() > 0.02 else "other" for w in words]
    rows = [(" ".join(words), " ".join(other)) for other in (words, edited, halves, shuffled)] + [("", ""), ("", "some")]
    pairs = document_fingerprints(spark.createDataFrame([(2 * i + j, t) for i, r in enumerate(rows) for j, t in enumerate(r)],
                                                        "doc_id long, text string"))
    one, other = (pairs.where(f"doc_id % 2 = {j}").selectExpr("doc_id div 2 as pair", f"fingerprint as f{j}") for j in (0, 1))
    same, near, moved, mixed, empty, half_empty = (
        r[0] for r in one.join(other, "pair").orderBy("pair").select(likeness(F.col("f0"), F.col("f1"))).collect())
    assert same == empty == 1 and half_empty == 0
    assert 0.85 < near < 1 and 0.5 < moved < near and mixed < 0.3


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_each_text_ends_with_the_beginning_of_the_next(spark, ranges):
    rng = random.Random(ranges)
    ids = [5, 6, *rng.sample(range(-50, 10**12), 58)]
    docs = {i: "é" + "".join(rng.choice("ab c") for _ in range(rng.choice([0, 2, 3, 50, 300]))) for i in ids} | {6: "", None: None}
    found = edited_fingerprints(spark.createDataFrame([(i, t, "clash", 1) for i, t in docs.items()], SCHEMA).repartition(5), ranges).collect()
    order = sorted(ids, reverse=True) + [None]
    want = {}
    for i, after in zip(order, order[1:] + order[:1]):
        text = docs[i] or ""
        cut = len(text) // 3
        want[i] = (len(text), text[:len(text) - cut] + (docs[after] or "")[:cut])
    assert {r["doc_id"]: (r["n_chars"], r["edited"]) for r in found} == want and len(found) == len(docs)
    assert all(0 <= r[c] <= 1 for r in found for c in ("near_edited", "near_next"))


def test_repeated_ids_and_single_and_empty_tables(spark):
    rows = [(3, "same text here", "", 0)] * 30 + [(None, "no id", "", 0)] * 2
    found = edited_fingerprints(spark.createDataFrame(rows, SCHEMA), 4).collect()
    assert len(found) == 32
    alone = edited_fingerprints(spark.createDataFrame(rows[:1], SCHEMA), 4).collect()
    assert [(r["edited"], r["near_next"]) for r in alone] == [("same text same", 1.0)]
    assert edited_fingerprints(spark.createDataFrame([], SCHEMA)).collect() == []
