"""Nearest vectors by inner product through multiprobe p-stable hashing.

Each table cuts a few random projections into cells; a vector's cells are its
bucket. Where a neighbour's projections may fall follows from how far away
neighbours are, which a bounded sample shows. So a query visits its own bucket
and then perturbed ones in the order of their estimated chance to hold a
neighbour, until the chances add up to the wanted recall. The candidates of all
tables are compared exactly and merged. Queries that met too few vectors are
compared with all of them.

Inner products become distances by one more dimension that gives every vector
the length of the longest one.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm.tables import pinned, read_table

NEIGHBOURS = 20
TABLES = 2
RECALL = 0.97
CELL_WIDTH = 1.5  # in standard deviations of a projection
# Vectors that show how far away neighbours are, and queries among them.
SAMPLE_VECTORS, SAMPLE_QUERIES = 20_000, 500
# Vectors wanted in a bucket, and vectors or queries compared in one unit of work.
BUCKET_VECTORS, BLOCK = 2000, 4000
# Queries whose best candidates a task holds before it passes them on.
HELD_QUERIES = 20_000

_ROW = "table int, bucket long, is_query boolean, vec_id long, vector array<double>"


@dataclass
class HashTables:
    """Random projections of ``length``-long vectors and the distance at which neighbours are expected."""

    directions: np.ndarray  # tables x projections x dimensions + 1
    offsets: np.ndarray  # tables x projections
    length: float
    distance: float
    recall: float  # of each table

    def lifted(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """Vectors of equal length in one more dimension; queries are scaled, which keeps the order of their products."""
        norms = np.linalg.norm(vectors, axis=1)
        if queries:
            return np.column_stack([vectors / norms[:, None], np.zeros(len(vectors))])
        vectors, norms = vectors / self.length, np.minimum(norms / self.length, 1)
        return np.column_stack([vectors, np.sqrt(1 - norms ** 2)])

    def positions(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Where projections lie, in cells: vectors x tables x projections."""
        return np.einsum("nd,tkd->ntk", self.lifted(vectors, queries), self.directions) / CELL_WIDTH + self.offsets

    def probes(self, position: np.ndarray) -> Iterator[tuple[int, ...]]:
        """Cells to visit in one table, likeliest first, until the chance to meet a neighbour reaches the recall."""
        spread = NormalDist(0, self.distance / CELL_WIDTH)
        reach = math.ceil(4 * spread.stdev) + 1
        cells = []
        for x in position:
            first = math.floor(x)
            chances = [(spread.cdf(c + 1 - x) - spread.cdf(c - x), c) for c in range(first - reach, first + reach + 1)]
            cells.append(sorted(chances, reverse=True))
        # Best first over the products of chances; only coordinates from the last raised one on are raised again.
        heap = [(-math.prod(c[0][0] for c in cells), 0, (0,) * len(cells))]
        total = 0.0
        while heap and total < self.recall:
            chance, last, picks = heapq.heappop(heap)
            total -= chance
            yield tuple(c[i][1] for c, i in zip(cells, picks))
            for k in range(last, len(cells)):
                if picks[k] + 1 < len(cells[k]):
                    raised = picks[:k] + (picks[k] + 1,) + picks[k + 1:]
                    heapq.heappush(heap, (-math.prod(c[i][0] for c, i in zip(cells, raised)), k, raised))


def fit_tables(vectors: DataFrame, neighbours: int, tables: int, recall: float) -> HashTables | None:
    """Hash tables for ``vectors`` (vec_id, vector), or null if there are none."""
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    count, length = vectors.agg(F.count(F.lit(1)), F.max(norm)).first()
    if not count:
        return None
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("vector").collect()
    sample = np.array([r[0] for r in rows])
    rng = np.random.default_rng(7)
    projections = max(1, round(math.log(max(1, count / BUCKET_VECTORS), 3)))
    fitted = HashTables(rng.standard_normal((tables, projections, sample.shape[1] + 1)), rng.random((tables, projections)),
                        length, 1.0, 1 - (1 - recall) ** (1 / tables))
    products = fitted.lifted(sample[:SAMPLE_QUERIES], True) @ fitted.lifted(sample, False).T
    np.fill_diagonal(products, -1)
    # The sample's nearest rank that stands for the last wanted neighbour; rounded up, so not too near.
    rank = min(len(sample), max(1, math.ceil(neighbours * len(sample) / count)))
    nearest = -np.partition(-products, rank - 1, axis=1)[:, rank - 1]
    fitted.distance = float(np.quantile(np.sqrt(np.maximum(2 - 2 * nearest, 1e-6)), 0.9))
    return fitted


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and vector of the rows that can take part: finite, not zero, and of the usual dimension."""
    vector = F.col("embedding").cast("array<double>")
    rows = embeddings.select("vec_id", vector.alias("vector")).where(
        (F.size("vector") > 0) & F.col("vec_id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def nearest_vectors(embeddings: DataFrame, is_query, neighbours: int = NEIGHBOURS, tables: int = TABLES,
                    recall: float = RECALL, block: int = BLOCK) -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``neighbours`` nearest other vectors.

    ``is_query`` is a condition on vec_id. Nearness is the inner product in
    double precision, ties go to the smaller vec_id. Vectors that are null or
    zero, or hold a null or non-finite number, take no part, nor do those of
    another dimension than most. Of rows with one vec_id the smallest vector
    counts. If there are fewer other vectors, all of them are returned.
    """
    vectors = pinned(usable_vectors(embeddings))
    index = fit_tables(vectors, neighbours, tables, recall)
    if index is None:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    asked = vectors.select("vec_id", "vector", is_query.alias("is_query"))
    found = pinned(_best_of_buckets(asked.mapInArrow(_bucket_rows(index), _ROW), neighbours, block))
    wanted = min(neighbours, vectors.count() - 1)
    complete = found.where(F.col("rank") == wanted).select(F.col("query_id").alias("vec_id"))
    short = pinned(asked.where("is_query").join(complete, "vec_id", "left_anti").select("vec_id", "vector"))
    if not wanted or short.isEmpty():
        return found
    # One bucket holds these queries and every vector.
    everything = short.withColumn("is_query", F.lit(True)).union(vectors.select("vec_id", "vector", F.lit(False))) \
        .select(F.lit(0).alias("table"), F.lit(0).cast("long").alias("bucket"), "is_query", "vec_id", "vector")
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti") \
        .union(_best_of_buckets(everything, neighbours, block))


def _best_of_buckets(rows: DataFrame, neighbours: int, block: int) -> DataFrame:
    """query_id, rank, vec_id and score of the nearest vectors that each query shares a bucket with."""
    sizes = rows.groupBy("table", "bucket").agg(
        F.ceil(F.count_if("is_query") / block).cast("int").alias("query_parts"),
        F.ceil(F.count_if(~F.col("is_query")) / block).cast("int").alias("vector_parts")).where("query_parts > 0 and vector_parts > 0")
    # Each part of a bucket's queries meets each part of its vectors in a unit of work of its own.
    own = F.pmod(F.xxhash64("vec_id"), F.when(F.col("is_query"), F.col("query_parts")).otherwise(F.col("vector_parts"))).cast("int")
    others = F.when(F.col("is_query"), F.col("vector_parts")).otherwise(F.col("query_parts"))
    unit = ["table", "bucket", "query_part", "vector_part"]
    units = (
        rows.join(sizes, ["table", "bucket"]).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
        .select("table", "bucket", F.when(F.col("is_query"), F.col("own")).otherwise(F.col("other")).alias("query_part"),
                F.when(F.col("is_query"), F.col("other")).otherwise(F.col("own")).alias("vector_part"),
                "is_query", "vec_id", "vector")
        .repartition(*unit).sortWithinPartitions(*unit)
    )
    found = units.mapInArrow(_comparer(neighbours), "query_id long, vec_id long, score double").distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours) \
        .select("query_id", "rank", "vec_id", "score")


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _bucket_rows(index: HashTables):
    """Each vector once for each table, and each query once more for each bucket that it visits."""
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix(batch.column("vector"))
            queries = np.flatnonzero(batch.column("is_query").to_numpy(zero_copy_only=False))
            places = [(t, hash(tuple(cells)), False, row) for row, at in enumerate(np.floor(index.positions(vectors)).astype(int).tolist())
                      for t, cells in enumerate(at)]
            if len(queries):
                places += [(t, hash(cells), True, row) for row, at in zip(queries.tolist(), index.positions(vectors[queries], True))
                           for t, position in enumerate(at) for cells in index.probes(position)]
            table, bucket, query, row = zip(*places)
            for start in range(0, len(row), 10_000):
                part = slice(start, start + 10_000)
                taken = pa.array(row[part])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(table[part], pa.int32()), pa.array(bucket[part], pa.int64()), pa.array(query[part], pa.bool_()),
                     batch.column("vec_id").take(taken), batch.column("vector").take(taken)],
                    names=["table", "bucket", "is_query", "vec_id", "vector"])
    return hashed


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                     neighbours: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query id, scores, ids) of each query's best vectors other than itself, best first."""
    for start in range(0, len(queries), 512):
        products = queries[start:start + 512] @ vectors.T
        products[query_ids[start:start + 512, None] == ids[None, :]] = -np.inf
        last = min(neighbours, len(ids)) - 1
        limits = -np.partition(-products, last, axis=1)[:, last]
        for query, name, row, limit in zip(queries[start:start + 512], query_ids[start:start + 512], products, limits):
            near = np.flatnonzero((row >= limit - 1e-9 * max(1.0, abs(limit))) & (row > -np.inf)) if limit > -np.inf \
                else np.flatnonzero(row > -np.inf)
            # Summed row by row, equal vectors get equal scores wherever they stand.
            scores = (vectors[near] * query).sum(axis=1)
            order = np.lexsort((ids[near], -scores))[:neighbours]
            yield int(name), scores[order], ids[near][order]


def _comparer(neighbours: int):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for unit in _units(batches):
            asks = unit.column("is_query").to_numpy(zero_copy_only=False)
            vectors, ids = _matrix(unit.column("vector")), unit.column("vec_id").to_numpy()
            for query, scores, found in nearest_in_block(vectors[asks], ids[asks], vectors[~asks], ids[~asks], neighbours):
                if query in best:
                    scores, found = np.r_[best[query][0], scores], np.r_[best[query][1], found]
                    found, first = np.unique(found, return_index=True)
                    order = np.lexsort((found, -scores[first]))[:neighbours]
                    scores, found = scores[first][order], found[order]
                best[query] = scores, found
            if len(best) >= HELD_QUERIES:
                yield _best_batch(best)
                best = {}
        yield _best_batch(best)
    return compare


def _units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each unit of work as one batch."""
    key, parts = None, []
    for batch in batches:
        keys = np.column_stack([batch.column(i).to_numpy() for i in range(4)])
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
        for start, end in zip(edges, edges[1:]):
            if start < end:
                if parts and tuple(keys[start]) != key:
                    yield pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
                    parts = []
                key = tuple(keys[start])
                parts.append(batch.slice(start, end - start))
    if parts:
        yield pa.Table.from_batches(parts).combine_chunks().to_batches()[0]


def _best_batch(best: dict[int, tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    names = np.repeat(np.array(list(best), np.int64), [len(s) for s, _ in best.values()])
    return pa.RecordBatch.from_arrays(
        [pa.array(names, pa.int64()), pa.array(np.concatenate([*(i for _, i in best.values()), np.empty(0, np.int64)]).astype(np.int64)),
         pa.array(np.concatenate([*(s for s, _ in best.values()), np.empty(0)]), pa.float64())],
        names=["query_id", "vec_id", "score"])


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
