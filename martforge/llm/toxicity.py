"""Toxicity of texts by a weighted finite-state pattern grammar.

A lexical transducer turns each clause into a string of symbols: insults,
threats, people addressed, negations and verbs of speech. Further transducers
rewrite that string one after another: an insult behind a negation is denied,
one behind a verb of speech is reported, one near a person is aimed. What is
left of a clause is scored, so the same word counts differently in "you are an
idiot", "not an idiot" and "he called me an idiot". A text's score is the
logistic function of the evidence in all its clauses.

The insults are a short English list and whatever words, or beginnings of
words, labelled texts show to be toxic in any language.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.tables import read_table

# Labelled texts that the grammar's weights are learned from, at most.
TRAINING_ROWS = 20_000
THRESHOLD = 0.7

INSULTS = "idiot moron stupid scum trash worthless pathetic loser clown disgusting dumb filth vermin".split()
THREATS = "kill hurt shoot stab strangle burn destroy".split()
PEOPLE = "you your yourself he she they him her them u tu vous usted du ihr".split()
NEGATIONS = "not never no isn aren wasn don nicht kein keine pas jamais nunca".split()
SPEECH = "said says say called calls wrote claimed quoted sagte dit dijo".split()

# Evidence for an insult (or threat) by what the grammar made of it, as a share of the word's own weight.
SHARES = {"I": 1.0, "A": 1.5, "d": 0.3, "r": 0.6, "H": 0.1, "K": 1.0}
SEED_WEIGHT = 4.0

_CLAUSE = re.compile(r"[.!?;:\n]+")
_WORD = re.compile(r"[^\W_]+")
# Each transducer keeps the length of the string, so symbols stay in line with their words.
_TRANSDUCERS = [
    (re.compile(r"(?<=N)([^IN]{0,2})I"), lambda m: m[1] + "d"),          # not an idiot
    (re.compile(r"(?<=S)(.*)"), lambda m: m[1].replace("I", "r")),       # he said ... idiot
    (re.compile(r"(?<=P)([^IP]{0,3})I"), lambda m: m[1] + "A"),          # you are an idiot
    (re.compile(r"I([^IP]{0,2})(?=P)"), lambda m: "A" + m[1]),           # idiot like you
    (re.compile(r"H([^HP]{0,2})(?=P)"), lambda m: "K" + m[1]),           # kill you
]
_SHORTEST, _LONGEST = 4, 8  # characters of a word's beginning that can be a learned insult


@dataclass
class Grammar:
    """Insults with their weights, and the logistic function from evidence to a score."""

    insults: dict[str, float]
    intercept: float = -3.0
    slope: float = 2.5

    def __post_init__(self):
        self.symbols = {w: s for words, s in ((PEOPLE, "P"), (NEGATIONS, "N"), (SPEECH, "S"), (THREATS, "H")) for w in words}
        self.beginnings = {w[:_SHORTEST] for w in self.insults}

    def weight(self, word: str) -> float:
        """The largest weight of the word or any of its beginnings; 0 if none is an insult."""
        if word[:_SHORTEST] not in self.beginnings:
            return 0.0
        found = [self.insults.get(word, 0.0)]
        found += [self.insults.get(word[:n] + "*", 0.0) for n in range(_SHORTEST, min(len(word), _LONGEST) + 1)]
        return max(found)

    def clause_evidence(self, words: list[str]) -> float:
        weights = [self.weight(w) for w in words]
        symbols = "".join("I" if x else self.symbols.get(w, ".") for w, x in zip(words, weights))
        if "I" not in symbols and "H" not in symbols:
            return 0.0
        for pattern, rewrite in _TRANSDUCERS:
            symbols = pattern.sub(rewrite, symbols)
        return sum(SHARES.get(s, 0.0) * (x or SEED_WEIGHT) for s, x in zip(symbols, weights))

    def evidence(self, text: str | None) -> float:
        """Evidence in the clauses of a text; texts without any insult or threat are settled by their set of words."""
        text = (text or "").lower()
        words = set(_WORD.findall(text))
        if not any(w[:_SHORTEST] in self.beginnings and self.weight(w) for w in words) and words.isdisjoint(THREATS):
            return 0.0
        return sum(self.clause_evidence(_WORD.findall(clause)) for clause in _CLAUSE.split(text))

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.intercept + self.slope * np.log1p(evidence))))


def word_beginnings(text: str | None) -> set[str]:
    """The words of a text, and their beginnings marked with a star."""
    words = {w for w in _WORD.findall((text or "").lower()) if len(w) >= _SHORTEST}
    return words | {w[:n] + "*" for w in words for n in range(_SHORTEST, min(len(w), _LONGEST) + 1)}


def learn_grammar(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Grammar:
    """Fit the grammar to ``labels`` (doc_id, toxic 0 or 1) of ``documents``.

    At most ``training_rows`` labelled rows are used, chosen by the hash of
    their doc_id. Rows without an id or with another label are ignored; without
    toxic examples the built-in lists and weights remain.
    """
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    # Bounded by training_rows. Copies of a text would count it more than once.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    insults = {w: SEED_WEIGHT for w in INSULTS}
    if not toxic or not clean:
        return Grammar(insults)

    counts = texts.mapInPandas(_term_counts, "term string, toxic long, clean long") \
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    share = toxic / (toxic + clean)
    t, c = F.col("toxic"), F.col("clean")
    # How much likelier the counts are if the term marks toxic texts than if it doesn't.
    gain = t * F.log(t / (t + c) / share) + F.when(c > 0, c * F.log(c / (t + c) / (1 - share))).otherwise(0)
    weight = F.log((t + 0.5) / (toxic + 1) / ((c + 0.5) / (clean + 1)))
    learned = counts.where("toxic > 1").select("term", "toxic", weight.alias("weight"), gain.alias("gain")) \
        .where("gain > 12 and weight > 2.5").collect()
    insults |= without_idle_beginnings({r["term"]: (r["toxic"], r["weight"]) for r in learned})

    grammar = Grammar(insults)
    fitted = texts.select(F.pandas_udf(lambda s: s.map(grammar.evidence), "double")("text").alias("evidence"), "toxic").toPandas()
    grammar.intercept, grammar.slope = fit_logistic(np.log1p(fitted["evidence"].to_numpy()), fitted["toxic"].to_numpy())
    return grammar


def without_idle_beginnings(terms: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Weights by term, without beginnings that owe nearly all their texts to one word ("path" to "pathetic")."""
    words = [(word, texts) for word, (texts, _) in terms.items() if not word.endswith("*")]
    idle = {word[:n] + "*" for word, texts in words for n in range(_SHORTEST, _LONGEST + 1)
            if texts >= 0.9 * terms.get(word[:n] + "*", (texts + 1e9,))[0]}
    return {term: weight for term, (_, weight) in terms.items() if term not in idle}


def _term_counts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        toxic: Counter = Counter()
        clean: Counter = Counter()
        for text, label in zip(batch["text"], batch["toxic"]):
            (toxic if label else clean).update(word_beginnings(text))
        terms = list(toxic.keys() | clean.keys())
        yield pd.DataFrame({"term": terms, "toxic": [toxic[x] for x in terms], "clean": [clean[x] for x in terms]})


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Intercept and slope (not below 0) by Newton's method, with a slight pull towards 0."""
    rows, beta = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-rows @ beta))
        step = np.linalg.solve((rows.T * (p * (1 - p))) @ rows + ridge * np.eye(2), rows.T @ (y - p) - ridge * beta)
        beta += np.clip(step, -2, 2)
        if abs(step).max() < 1e-6:
            break
    return float(beta[0]), max(0.0, float(beta[1]))


def toxicity(grammar: Grammar, text: str = "text") -> Column:
    """The score of each text, from 0 to 1. A null text scores like an empty one."""
    return F.pandas_udf(lambda s: pd.Series(grammar.score(s.map(grammar.evidence).to_numpy(float)), index=s.index), "double")(text)


def held_out() -> Column:
    """The third of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learned_from(documents: DataFrame, labels: DataFrame) -> Grammar:
    """The grammar fitted to the labels that aren't held out."""
    return learn_grammar(documents, labels.where(~held_out()))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    documents = read_table(spark, folder, "documents")
    grammar = learned_from(documents, read_table(spark, folder, "labels"))
    return documents.select("doc_id", held_out().alias("held_out"), toxicity(grammar).alias("score")) \
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
