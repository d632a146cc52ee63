"""Repeated passages against a plain dictionary of every word run."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from martforge.llm.substring_dedup import edge_anchors, without_repeats
from martforge.llm.wordhash import WHITE_SPACE, ngram_hashes, word_hashes

SCHEMA = "doc_id long, text string, edge string, position int, copy string"


def plain(rows, span):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    first = {}
    for (i, _), w in zip(rows, words):
        for p in range(len(w) - span + 1):
            if i is not None:
                first[tuple(w[p:p + span])] = min(i, first.get(tuple(w[p:p + span]), i))
    out = []
    for (i, _), w in zip(rows, words):
        gone = {q for p in range(len(w) - span + 1) if i is not None and first[tuple(w[p:p + span])] < i
                for q in range(p, p + span)}
        out.append((i, len(w), len(gone), " ".join(x for q, x in enumerate(w) if q not in gone)))
    return sorted(out, key=str)


def run(spark, rows, **options):
    frame = spark.createDataFrame([(i, t, "", 0, "") for i, t in rows], SCHEMA)
    return sorted((tuple(r) for r in without_repeats(frame, **options).collect()), key=str)


@pytest.mark.parametrize("span", [13, 8, 3])
def test_equals_plain_removal(spark, span):
    rng = random.Random(span)
    word = lambda: rng.choice(["a", "A", "b,", "é", "the", "of", "\x00", "long-word"] + [f"w{rng.randrange(300)}"] * 9)
    passages = [" ".join(word() for _ in range(rng.randrange(5, 60))) for _ in range(12)]
    texts = []
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.4 else " ".join(word() for _ in range(rng.randrange(1, 30)))
                 for _ in range(rng.randrange(1, 6))]
        texts.append(rng.choice([" ", "\n", " \t\x0b "]).join(parts))
    texts += [texts[3], texts[3], texts[9] + " more", None, "", " \n", "same word " * 200, "same word " * 150, "short", "short"]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    rows = list(zip(ids, texts)) + [(ids[3], texts[3]), (ids[3], texts[20]), (None, texts[9]), (None, None)]
    assert run(spark, rows, span=span) == plain(rows, span)


def test_empty_table(spark):
    assert run(spark, []) == []


def test_equal_runs_share_their_anchor():
    words = word_hashes(b" ".join(b"w%d" % (i % 40) for i in range(120)), WHITE_SPACE)
    anchors, edges = edge_anchors(words, 13), ngram_hashes(words, 13)
    assert len(anchors) == len(edges) == 108
    assert np.array_equal(anchors[:40], anchors[40:80]) and np.array_equal(edges[:40], edges[40:80])


def test_hashes_of_a_long_text_do_not_depend_on_segments():
    text = b" ".join(b"word%d" % (i % 1000) for i in range(300_000))
    words = word_hashes(text, WHITE_SPACE)
    assert len(words) == 300_000 and len(np.unique(words)) == 1000
    assert len(word_hashes(b"x" * 3_000_000, WHITE_SPACE)) == 1
