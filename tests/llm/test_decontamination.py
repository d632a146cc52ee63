"""Passage search against a plain scan of every window at every position."""

from __future__ import annotations

import random
import re

from martforge.llm.decontamination import PassageIndex, find_passages, merge_ranges, split_words

DOCS = "doc_id long, text string, items string, n_words int"
ITEMS = "item_id long, text string, starts string"


def plain_words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_search(doc, items, window):
    words, hit, found = plain_words(doc), set(), set()
    for item, text in items:
        own = plain_words(text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == own[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add("" if item is None else str(item))
    return len(words), hit, sorted(found)


def test_words_match_the_definition():
    text = "Éa-B\tc1_d [x] «ok» İi\x00z end"
    assert [w.decode() for w in split_words(text.encode())] == plain_words(text)


def test_search_equals_plain_scan(spark):
    rng = random.Random(7)
    some = lambda n: " ".join(rng.choice(["a", "B", "é", "of", "the"]) for _ in range(n))
    items = [(i, some(rng.choice([1, 2, 3, 5, 6, 9]))) for i in range(2, 12)] + [(0, None), (1, "..."), (None, "z z z z z z")]
    items = [x for x in items if len(plain_words(x[1])) != 1] + [(99, "Solo")]
    docs = [(i, some(rng.randrange(0, 60))) for i in range(40)]
    docs += [(3, docs[3][1]), (70, None), (71, ""), (72, "x solo, y"), (73, "Z z Z-z z z"), (None, items[0][1])]
    frame = spark.createDataFrame([(a, b, "", 0) for a, b in docs], DOCS)
    tests = spark.createDataFrame([(a, b, "") for a, b in items], ITEMS)
    for block_words in (1_000_000, 7):  # one block, and several passes
        found = find_passages(frame, tests, window=5, block_words=block_words).collect()
        key = lambda r: (str(r[0]), str(r[1]))
        assert len(found) == len(docs)
        for (doc, text), row in zip(sorted(docs, key=key), sorted(found, key=key)):
            n, hit, names = plain_search(text, items, 5)
            covered = {i for s, e in zip(row["starts"], row["ends"]) for i in range(s, e)}
            assert (row["n_words"], covered, row["items"]) == (n, hit, names), (doc, text)


def test_no_benchmark_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b", "", 0)], DOCS)
    none = spark.createDataFrame([], ITEMS)
    assert [(r["n_words"], r["starts"], r["items"]) for r in find_passages(docs, none).collect()] == [(2, [], [])]
    assert find_passages(docs.limit(0), none).collect() == []


def test_long_text_skips_ahead():
    index = PassageIndex([("7", [b"w%d" % i for i in range(12)])])
    words = [b"x"] * 500_000 + [b"w%d" % i for i in range(1, 11)]
    assert list(index.occurrences(words)) == [(500_000, 500_010, ("7",))]


def test_merge_ranges():
    assert merge_ranges([(5, 8), (0, 2), (2, 3), (6, 7)]) == [(0, 3), (5, 8)]
