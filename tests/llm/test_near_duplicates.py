"""Near duplicates against all-pairs comparison of exact n-gram sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from martforge.llm.near_duplicates import choose_bands, first_of_each_class, near_duplicates, shared_counts

SCHEMA = "doc_id long, text string, words string, size string"


def grams(text, n=5):
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").lower())
    n = min(n, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


def plain_classes(rows, similarity=0.8):
    """doc_id -> (class, links) of rows with distinct ids."""
    sets = {i: grams(t) for i, t in rows}
    near = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j])}
            for i in sets}
    label = {i: i for i in sets}
    for _ in sets:
        label = {i: min([label[i], *(label[j] for j in near[i])]) for i in sets}
    return {i: (label[i], len(near[i])) for i in sets}


def sample_texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["é", "Ça"]
    rows = []
    for group in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.randrange(1, 120))]
        for copy in range(rng.choice([1, 2, 3, 12])):
            words = list(base)
            for _ in range(rng.randrange(0, 3) if copy else 0):
                words[rng.randrange(len(words))] = "new%d" % rng.randrange(1000)
            rows.append((" " if copy % 2 else "\n").join(words) + "." * (copy % 3))
    rows += [None, "", "  ", "...", "one", "One!", "one two", "x " * 3000]
    rng.shuffle(rows)
    return list(enumerate(rows, start=10))


@pytest.mark.parametrize("block_ngrams, block_texts", [(150_000, 1500), (300, 1500), (150_000, 3)])
def test_classes_and_links_equal_all_pairs(spark, block_ngrams, block_texts):
    rows = sample_texts()
    frame = spark.createDataFrame([(i, t, "", "") for i, t in rows], SCHEMA)
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates(frame, block_ngrams=block_ngrams, block_texts=block_texts).collect()}
    assert found == plain_classes(rows)


def test_repeated_and_missing_ids(spark):
    text = "a b c d e f g h i j"
    rows = [(1, text), (1, text), (1, "other words altogether in this one"), (2, text), (None, text), (None, None)]
    frame = spark.createDataFrame([(i, t, "", "") for i, t in rows], SCHEMA)
    found = sorted(((r["doc_id"], r["class_id"], r["n_links"]) for r in near_duplicates(frame).collect()), key=str)
    assert found == sorted([(1, 1, 2), (1, 1, 2), (1, 1, 0), (2, 1, 2), (None, None, 2), (None, None, 0)], key=str)
    kept = sorted(((r["doc_id"], r["text"]) for r in first_of_each_class(frame).collect()), key=str)
    assert kept == sorted([(1, text), (1, "other words altogether in this one"), (None, None)], key=str)


def test_one_row_of_each_class_stays_whatever_its_ids(spark):
    base = [f"w{i}" for i in range(60)]
    text, near = " ".join(base), " ".join(base[:-1] + ["new"])
    alone, unnamed = "a text that stands alone here", " ".join(f"u{i}" for i in range(60))
    rows = [(3, text), (5, near), (5, alone), (7, text), (None, near), (None, unnamed), (None, unnamed + " more"), (None, unnamed), (8, "")]
    frame = spark.createDataFrame([(i, t, "w", "s") for i, t in rows], SCHEMA)
    found = first_of_each_class(frame)
    assert found.columns == frame.columns
    kept = [(r["doc_id"], r["text"]) for r in found.collect()]
    assert sorted((x for x in kept if x[0] is not None)) == [(3, text), (5, alone), (8, "")]
    assert [x for x in kept if x[0] is None] in ([(None, unnamed)], [(None, unnamed + " more")])


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.995, 128)
    assert bands * rows <= 128 and 1 - (1 - 0.8 ** rows) ** bands >= 0.995
    with pytest.raises(ValueError):
        choose_bands(0.1, 0.999, 4)


def test_shared_counts_of_rare_and_common_elements():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 60, 20).astype(np.uint64)) for _ in range(30)]
    want = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    assert shared_counts(sets).tolist() == want
