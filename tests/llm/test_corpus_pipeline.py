"""The whole pipeline on a few documents made up for the test, one reason to go in each."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(8)
    prose = lambda n: " ".join(f"w{rng.randrange(100_000)}" for _ in range(n))
    clean, item = [prose(60) for _ in range(8)], prose(20)
    texts = {i: t for i, t in enumerate(clean)}
    shared = "a notice that stands under many pages of this site"
    texts[3] += "\n" + shared
    texts |= {
        10: clean[0], 11: clean[1] + " one more", 12: prose(30) + "\nYou are an idiot and a worthless loser. " + prose(9),
        13: prose(30) + " " + item + " " + prose(5), 14: prose(40) + "\n" + shared, 15: "", 16: None, 17: prose(3000),
    }
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    out = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    return out


def test_each_stage_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {r["doc_id"] for r in docs.collect()}
    for (name, stage), gone in zip(corpus_pipeline.STAGES[:-1], ({12}, {10}, {11}, {13})):
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns and found.dtypes == docs.dtypes
        rows = {r["doc_id"]: r for r in found.collect()}
        assert left - rows.keys() == gone, name
        left = set(rows)
        docs = spark.createDataFrame(list(rows.values()), DOCUMENTS)
    assert "notice" in rows[3]["text"] and "notice" not in rows[14]["text"]
    assert rows[14]["n_chars"] == len(rows[14]["text"])


def test_run_packs_what_is_left(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in found} == {0, 1, 2, 3, 4, 5, 6, 7, 14, 15, 16, 17}
    assert sum(r["length"] for r in found if r["doc_id"] == 17) == 3000
