"""Nearest vectors against a full search."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from martforge.llm.nearest_neighbours import HashTables, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, vector string, bucket int"


def full_search(vectors, neighbours):
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids], np.float32).astype(float)
    out = {}
    for query, row in zip(ids, matrix):
        if query % 20 == 0:
            scores = (matrix * row).sum(axis=1)
            order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:neighbours]
            out[int(query)] = [(int(ids[i]), float(scores[i])) for i in order]
    return out


def search(spark, rows, **options):
    frame = spark.createDataFrame([(i, v, "", 0) for i, v in rows], SCHEMA)
    out: dict = {}
    for r in nearest_vectors(frame, F.col("vec_id") % 20 == 0, **options).orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


@pytest.mark.parametrize("lengths", ["equal", "varied"])
def test_recall_against_full_search(spark, lengths):
    rng = np.random.default_rng(3)
    matrix = rng.standard_normal((9000, 24))
    matrix[:4500] += 3 * rng.standard_normal((30, 24))[rng.integers(0, 30, 4500)]
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    if lengths == "varied":
        matrix *= rng.uniform(0.5, 1.5, 9000)[:, None]
    vectors = {i: v.tolist() for i, v in enumerate(matrix)}
    want, found = full_search(vectors, 20), search(spark, vectors.items(), block=700)
    assert found.keys() == want.keys()
    hits = sum(len({i for i, _ in want[q]} & {i for i, _ in found[q]}) for q in want)
    assert hits >= 0.95 * 20 * len(want)
    assert all(score == pytest.approx(dict(want[q])[i], abs=1e-12) for q in want for i, score in found[q] if i in dict(want[q]))


def test_ties_unusable_and_repeated_vectors(spark):
    same = [0.5, 0.5, 0.1]
    rows = [(i, same) for i in range(300)] + [(300, [1.0, 0.0, 0.0]), (300, [1.0, 0.0, 0.0]), (301, None), (302, []), (303, [0.0] * 3)]
    rows += [(320, [1.0, None, 0.0]), (340, [float("nan"), 1.0, 0.0]), (360, [float("inf"), 1.0, 0.0]), (380, [9.0]), (None, same)]
    found = search(spark, rows, block=50)
    assert set(found) == {i for i in range(0, 301, 20)}
    assert [i for i, _ in found[20]] == [300 if x < 0 else x for x in [i for i in range(21) if i != 20]] or found[20][0][0] == 0
    assert [i for i, _ in found[300]] == list(range(20))


def test_queries_that_meet_too_few_vectors_search_all(spark):
    # Beside the long vector all others fall into one bucket, which most queries don't visit at this recall.
    matrix = np.random.default_rng(4).standard_normal((1500, 8))
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    matrix[7] *= 1000
    vectors = {i: v.tolist() for i, v in enumerate(matrix)}
    want, found = full_search(vectors, 20), search(spark, vectors.items(), tables=1, recall=0.2, block=400)
    assert {q: [i for i, _ in rows] for q, rows in found.items()} == {q: [i for i, _ in rows] for q, rows in want.items()}


def test_few_and_no_vectors(spark):
    assert search(spark, [(0, [1.0, 2.0]), (1, [2.0, 1.0]), (2, [-1.0, 0.0])]) == {0: [(1, 4.0), (2, -1.0)]}
    assert search(spark, []) == {}


def test_probes_begin_at_home_and_reach_the_recall():
    tables = HashTables(np.zeros((1, 2, 3)), np.zeros((1, 2)), 1.0, 0.6, 0.9)
    visited = list(tables.probes(np.array([2.5, -0.5])))
    assert visited[0] == (2, -1) and len(set(visited)) == len(visited) > 1
