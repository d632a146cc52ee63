"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.config import checkpoint_dir
from martforge.operators.skew import splittable

# Edges for one task. Small graphs would else be cut into as many tasks, each with files of its own, as a session has partitions.
TASK_EDGES = 10_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id connected to it) of every node of ``edges`` (a long, b long).

    Alternates two steps until nothing changes: each node's larger neighbours,
    then its smaller ones, are linked to its smallest neighbour. Every step is
    an aggregation and a join on node ids, and never holds more edges than the
    graph began with. A node with very many neighbours is spread over tasks. Self-loops are allowed and keep a node in the result.
    """
    checkpoint_dir(edges.sparkSession)
    nodes = edges.select(F.col("a").alias("id")).union(edges.select(F.col("b").alias("id"))).distinct()
    state = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .distinct().checkpoint()
    seen = _digest(state)
    while seen[0]:
        # Never one task alone, whose output Spark would not spread again.
        tasks = max(2, -(-seen[0] // TASK_EDGES))
        state = state.coalesce(tasks)
        both = state.union(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")).coalesce(tasks)
        larger = both.where("b > a").join(splittable(smallest, "a").coalesce(tasks), "a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .coalesce(tasks).distinct().coalesce(tasks)
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        state = (
            larger.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(smallest.select("a", F.col("m").alias("b"))).coalesce(tasks).distinct().coalesce(tasks).checkpoint()
        )
        before, seen = seen, _digest(state)
        if seen == before:
            break
    return nodes.join(state.select(F.col("a").alias("id"), F.col("b").alias("component")), "id", "left") \
        .select("id", F.coalesce("component", "id").alias("component"))


def _digest(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]
