"""The grammar on single clauses, and learning on made-up labelled texts with a held-out part."""

from __future__ import annotations

import random
import zlib

import pytest

from martforge.llm.toxicity import (
    INSULTS, SEED_WEIGHT, Grammar, held_out, learned_from, toxicity, without_idle_beginnings,
)

SCHEMA = "doc_id long, text string, toxic string, score int"


@pytest.fixture(scope="module")
def grammar():
    return Grammar({w: SEED_WEIGHT for w in INSULTS})


def test_clauses_are_scored_by_their_pattern(grammar):
    plain, aimed, denied, reported = (grammar.evidence(x) for x in (
        "What an idiot.", "You are an idiot!", "Surely not an idiot.", "The paper called them idiot."))
    assert aimed > plain > reported > denied > 0
    assert grammar.evidence("I will kill you") > grammar.evidence("we kill weeds") > 0
    assert grammar.evidence("Not today. An idiot") == plain  # a negation doesn't reach into the next clause
    assert grammar.evidence("A path through a lovely garden") == grammar.evidence("") == grammar.evidence(None) == 0


def test_beginnings_need_several_words():
    terms = {"pathetic": (50, 6.0), "path*": (51, 5.0), "zorp*": (40, 5.0), "zorpa": (12, 4.0)}
    assert without_idle_beginnings(terms) == {"pathetic": 6.0, "zorp*": 5.0, "zorpa": 4.0}


def test_learns_unknown_insults_from_labels(spark):
    # Invented words: texts with a word that begins with "zorp" are labelled toxic.
    rng = random.Random(4)
    texts = []
    for i in range(600):
        words = ["w%d" % rng.randrange(500) for _ in range(40)]
        if i % 5 == 0:
            words[rng.randrange(40)] = "zorp" + rng.choice("abcdefghij") + rng.choice("klm")
        texts.append((i, " ".join(words), None, 0))
    documents = spark.createDataFrame(texts + [(700, None, "", 0), (701, "", "", 0), (None, "zorpxx", "", 0)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(1, None), (None, 1), (2, 7)],
                                   "doc_id long, toxic int")
    learned = learned_from(documents, labels)
    found = documents.select("doc_id", held_out().alias("out"), toxicity(learned).alias("value")).collect()
    assert len(found) == 603 and all(0 <= r["value"] <= 1 for r in found)
    assert all(r["out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in found if r["doc_id"] is not None)
    right = [(r["value"] >= 0.7) == (r["doc_id"] % 5 == 0) for r in found if r["doc_id"] is not None and r["doc_id"] < 600 and r["out"]]
    assert len(right) > 150 and sum(right) >= 0.97 * len(right)
    by_id = {r["doc_id"]: r["value"] for r in found}
    assert by_id[700] == by_id[701] < 0.5 < by_id[None]


def test_without_labels_the_lists_remain(spark):
    documents = spark.createDataFrame([(1, "you idiot", "", 0), (2, "fine", "", 0)], SCHEMA)
    learned = learned_from(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    scores = {r["doc_id"]: r["value"] for r in documents.select("doc_id", toxicity(learned).alias("value")).collect()}
    assert scores[1] >= 0.7 > 0.1 > scores[2]
