"""Documents that share most of their word n-grams: a Jaccard self-join by MinHash banding.

1. Equal word sequences become one text, so copies cost one row each.
2. Each text's MinHash signature is cut into bands. The numbers of bands and
   rows follow from the similarity threshold and the wanted recall
   (``choose_bands``). Texts that agree on a band meet in a shuffle on its hash.
3. Texts linked through any band form a candidate cluster. Within a cluster
   every pair is compared on its full n-gram sets. Large clusters are cut into
   blocks, and each pair of blocks is a unit of work of its own, so no task
   holds a whole cluster. Only link counts and one edge per text leave a task,
   never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from martforge.llm.tables import pinned, read_table, with_rest, without_rest
from martforge.llm.wordhash import LETTERS_AND_DIGITS, ngram_hashes, word_hashes
from martforge.operators.components import connected_components
from martforge.operators.skew import splittable

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.995
MOST_HASHES = 128
# n-grams and texts in one block of a candidate cluster. Both bound the memory of a comparison, which
# holds the n-grams of two blocks and a number for each pair of their texts.
BLOCK_NGRAMS = 150_000
BLOCK_TEXTS = 1500


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """(bands, rows) with the most rows, so the fewest false candidates, that find ``recall`` of the pairs at ``similarity``."""
    for rows in range(most_hashes, 0, -1):
        miss = 1 - similarity ** rows
        bands = next((b for b in range(1, most_hashes // rows + 1) if 1 - miss ** b >= recall), None)
        if bands:
            return bands, rows
    raise ValueError(f"{most_hashes} hashes can't find {recall} of the pairs at similarity {similarity}")


def text_ngrams(text: str | None, n: int = NGRAM) -> tuple[int, np.ndarray]:
    """The hash of a text's words and its distinct hashed n-grams, sorted.

    A text of fewer than ``n`` words, but not none, is one n-gram.
    """
    words = word_hashes((text or "").lower().encode(), LETTERS_AND_DIGITS)
    if not len(words):
        return 0, words
    return int(ngram_hashes(words, len(words)).view(np.int64)[0]), np.unique(ngram_hashes(words, min(n, len(words))))


def band_hashes(ngrams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of the MinHash signature of a non-empty n-gram set."""
    factors = np.random.default_rng(1).integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = np.random.default_rng(2).integers(0, 1 << 32, bands * rows, dtype=np.uint32)
    values = (ngrams >> np.uint64(32)).astype(np.uint32)
    signature = np.full(bands * rows, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 8192):
        part = factors[:, None] * values[None, start:start + 8192] + shifts[:, None]
        np.minimum(signature, part.min(axis=1), out=signature)
    return ngram_hashes(signature.astype(np.uint64), rows)[::rows]


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, ngram: int = NGRAM,
                    recall: float = RECALL, block_ngrams: int = BLOCK_NGRAMS, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """Per document: doc_id, class_id and n_links.

    Two documents are linked if the Jaccard similarity of their sets of
    lower-cased word n-grams reaches ``similarity``. ``n_links`` counts a
    document's linked partners, copies included; ``class_id`` is the smallest
    doc_id that can be reached over links. Documents without words have no
    links and a class of their own, rows without a doc_id a null class.
    Repeated doc_ids with the same words count as copies.
    """
    signed = _signed(documents, similarity, ngram, recall)
    classed, links = _classed_texts(documents.where("doc_id is not null"), signed.where("doc_id is not null"),
                                    similarity, ngram, block_ngrams, block_texts)
    first = classed.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    of_text = (
        classed.join(first, "component").join(links, "id", "left")
        .select(F.col("id").alias("words"), "class_id",
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    return (
        signed.select("doc_id", F.when(F.col("size") > 0, F.col("words")).alias("words"))
        .join(of_text, "words", "left")
        .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id"),
                F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
    )


def _signed(documents: DataFrame, similarity: float, ngram: int, recall: float) -> DataFrame:
    """doc_id, hash of the words, number of n-grams and band hashes of every row."""
    bands, rows = choose_bands(similarity, recall)
    return pinned(documents.select("doc_id", "text").mapInArrow(
        _signer(ngram, bands, rows), "doc_id long, words long, size int, bands array<long>"))


def _classed_texts(documents: DataFrame, signed: DataFrame, similarity: float, ngram: int,
                   block_ngrams: int, block_texts: int) -> tuple[DataFrame, DataFrame]:
    """(id, smallest doc_id, copies and component of each distinct word sequence; id and links of those compared)."""
    # One row for each distinct word sequence, known by the hash of its words.
    texts = pinned(
        signed.where("size > 0").groupBy(F.col("words").alias("id"))
        .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"),
             F.first("bands").alias("bands")))
    compared = _compare(documents, texts, _candidate_clusters(texts), similarity, ngram, block_ngrams, block_texts)
    classes = connected_components(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classed = texts.select("id", "doc_id", "copies").join(classes, "id", "left") \
        .withColumn("component", F.coalesce("component", "id"))
    return classed, compared.groupBy("id").agg(F.sum("links").alias("links"))


def _signer(ngram: int, bands: int, rows: int):
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, hashes = [], [], []
            for text in batch.column(1):
                key, grams = text_ngrams(text.as_py(), ngram)
                keys.append(key)
                sizes.append(len(grams))
                hashes.append(band_hashes(grams, bands, rows).view(np.int64) if len(grams) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.int64()), pa.array(sizes, pa.int32()),
                 pa.array(hashes, pa.list_(pa.int64()))], names=["doc_id", "words", "size", "bands"])
    return sign


def _candidate_clusters(texts: DataFrame) -> DataFrame:
    """id and cluster of every text that shares a band with another one."""
    members = texts.select("id", F.posexplode("bands").alias("band", "hash"))
    shared = members.groupBy("band", "hash").agg(F.min("id").alias("first"), F.max("id").alias("last")) \
        .where("first <> last").drop("last")
    edges = members.join(splittable(shared, "band", "hash"), ["band", "hash"]).select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    return connected_components(edges).select("id", F.col("component").alias("cluster"))


def _compare(documents: DataFrame, texts: DataFrame, clusters: DataFrame, similarity: float, ngram: int,
             block_ngrams: int, block_texts: int) -> DataFrame:
    """id, links (documents linked to it) and root (a text it is connected to, or itself) from each unit of work."""
    members = clusters.join(texts.select("id", "doc_id", "copies", "size"), "id")
    blocks = members.groupBy("cluster").agg(
        F.ceil(F.greatest(F.sum("size") / block_ngrams, F.count(F.lit(1)) / block_texts)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = (
        members.join(splittable(blocks, "cluster"), "cluster").withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "copies", "cluster", "block",
                F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    # Texts that only rows without a doc_id have are found among all such rows.
    grams = documents.select("doc_id", "text").join(members.select("doc_id").distinct(), "doc_id").select("text") \
        .union(documents.where("doc_id is null").select("text")).mapInArrow(_gram_sets(ngram), "id long, grams binary")
    units = placed.join(grams, "id").repartition("cluster", "low", "high") \
        .sortWithinPartitions("cluster", "low", "high", "id")
    return pinned(units.select("cluster", "low", "high", "block", "id", "copies", "grams")
                  .mapInArrow(_comparer(similarity), "id long, links long, root long"))


def _gram_sets(ngram: int):
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, grams = [], []
            for text in batch.column(0):
                key, ngrams = text_ngrams(text.as_py(), ngram)
                keys.append(key)
                grams.append(ngrams.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(grams, pa.binary())],
                                             names=["id", "grams"])
    return sets


def _comparer(similarity: float):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, rows = None, []
        for batch in batches:
            out = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[:3] != unit:
                    out += linked(rows, similarity) if rows else []
                    unit, rows = row[:3], []
                if not rows or rows[-1][4] != row[4]:  # a repeated document brings its text again
                    rows.append(row)
            yield _link_batch(out)
        yield _link_batch(linked(rows, similarity) if rows else [])
    return compare


def _link_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["id", "links", "root"])


def linked(rows: list[tuple], similarity: float) -> list[tuple[int, int, int]]:
    """(id, documents linked, smallest id it is connected to) for the texts of one unit.

    ``rows`` are (cluster, low, high, block, id, copies, n-gram bytes). With two
    different blocks only pairs across them count; pairs within a block belong
    to the unit of that block with itself.
    """
    across = rows[0][1] != rows[0][2]
    ids, copies = np.array([r[4] for r in rows]), np.array([r[5] for r in rows])
    block = np.array([r[3] for r in rows])
    grams = [np.frombuffer(r[6], np.uint64) for r in rows]
    sizes = np.array([len(g) for g in grams])
    shared = shared_counts(grams)
    linked_pairs = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-9
    np.fill_diagonal(linked_pairs, False)
    if across:
        linked_pairs &= block[:, None] != block[None, :]
    counts = linked_pairs @ copies
    left, right = np.nonzero(linked_pairs)
    roots, before = ids.copy(), None
    while before is None or (roots != before).any():
        before = roots.copy()
        np.minimum.at(roots, left, before[right])
    return list(zip(ids.tolist(), counts.tolist(), roots.tolist()))


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each pair of sets has in common."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    times = np.diff(np.r_[first, len(values)])
    counts = np.zeros(n * n, np.int64)
    # Elements of few sets: pair each with the next ones. Elements of many: a matrix product.
    few = np.repeat(times, times) <= 8
    for step in range(1, min(8, n)):
        same = np.flatnonzero((values[step:] == values[:-step]) & few[step:])
        counts += np.bincount(owner[same] * n + owner[same + step], minlength=n * n)
    counts = counts.reshape(n, n)
    counts += counts.T
    column = np.cumsum(times > 8) - 1
    many, column = owner[~few], np.repeat(column, times)[~few]
    for start in range(0, column[-1] + 1 if len(column) else 0, 4096):
        here = slice(*np.searchsorted(column, [start, start + 4096]))
        matrix = np.zeros((n, 4096), np.float32)
        matrix[many[here], column[here] - start] = 1
        counts += (matrix @ matrix.T).astype(np.int64)
    np.fill_diagonal(counts, [len(s) for s in sets])
    return counts


def first_of_each_class(documents: DataFrame, similarity: float = SIMILARITY, ngram: int = NGRAM,
                        recall: float = RECALL, block_ngrams: int = BLOCK_NGRAMS, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """The documents without near duplicates: of each class one row with the smallest doc_id stays.

    Rows are told apart by doc_id and words together, so a doc_id may come with
    several texts. Rows without a doc_id take part and come last in the order.
    Rows without words all stay.
    """
    signed = _signed(documents, similarity, ngram, recall)
    classed, _ = _classed_texts(documents, signed, similarity, ngram, block_ngrams, block_texts)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "id")
    firsts = pinned(classed.groupBy("component").agg(F.min(order).alias("first"))
                    .select(F.col("first.id").alias("words"), F.col("first.doc_id").alias("first_id")))
    stays = F.col("words").isNull() | F.col("found") & F.col("doc_id").eqNullSafe(F.col("first_id"))
    marked = firsts.withColumn("found", F.lit(True))
    ids = pinned(
        signed.select("doc_id", F.when(F.col("size") > 0, F.col("words")).alias("words")).join(marked, "words", "left")
        .groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"), F.count_if(stays).alias("staying"))
        .where("doc_id is null or rows > 1 or staying = 0"))
    left = documents.where("doc_id is not null").join(ids.select("doc_id"), "doc_id", "left_anti").select(*documents.columns)
    shared = ids.where("doc_id is null or staying > 0")
    if shared.isEmpty():
        return left
    # Only rows that share their doc_id, or have none, need a look at their words.
    rows = with_rest(documents)
    rows = rows.join(shared.select("doc_id"), "doc_id", "left_semi").union(rows.where("doc_id is null"))
    schema = StructType([*rows.schema.fields]).add("words", LongType())
    rows = rows.mapInArrow(_with_words, schema).join(marked, "words", "left").where(stays)
    rows = rows.where("words is null").union(rows.where("words is not null").dropDuplicates(["words"]))
    return left.union(without_rest(rows, documents.columns))


def _with_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [text_ngrams(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([key if len(grams) else None for key, grams in found], pa.int64())],
                                         names=[*batch.schema.names, "words"])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class and the number of partners of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
