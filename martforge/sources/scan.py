"""Scanning the source system: Parquet files or a relational database over JDBC.

A scan with a date parameter is a filter on the order date; Spark pushes it
into the Parquet reader (row groups are skipped by their statistics) or into
the database query. For databases the read is split into ranges of an
integer key, each read by its own task. The ranges come from
``range_predicates``: they cover the whole key space, nulls included, and
never overlap, so no row is lost or read twice at a boundary.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.config import DEFAULT_CUTOFF
from martforge.functions.normalize import wall_clock
from martforge.sources.tables import Sources


def scan_order_headers(sources: Sources, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Every order-header row dated on or after ``cutoff``, all columns unchanged, copies kept."""
    return sources.order_headers.filter(F.col("order_date") >= wall_clock(cutoff))


def range_predicates(column: str, lower: int, upper: int, parts: int) -> list[str]:
    """SQL predicates splitting ``column`` into ``parts`` contiguous, non-overlapping ranges.

    The first range is open below and also takes nulls; the last is open
    above, so every row matches exactly one predicate.
    """
    parts = max(1, parts)
    if upper <= lower or parts == 1:
        return [f"{column} IS NULL OR {column} IS NOT NULL"]
    step = max(1, (upper - lower) // parts)
    bounds = [lower + step * i for i in range(1, parts) if lower + step * i < upper]
    predicates = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    predicates += [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(bounds, bounds[1:])]
    predicates.append(f"{column} >= {bounds[-1]}")
    return predicates


def balanced_ranges(df: DataFrame, key: str, ranges: int = 16) -> list[tuple[int, int, int]]:
    """(first, last, rows) of at most ``ranges`` ranges of an integer ``key`` with about equal rows, however uneven the keys are.

    No range holds more than twice the mean, unless it holds a single key.
    Spark sorts the keys roughly into many pieces and counts them; a piece that
    is too large is cut around its most frequent key; then neighbours are joined.
    """
    keys = df.select(F.col(key).alias("id")).filter(F.col("id").isNotNull())
    summary = [F.min("id").alias("first"), F.max("id").alias("last"), F.count(F.lit(1)).alias("rows")]
    waiting = [tuple(r)[1:] for r in keys.repartitionByRange(16 * ranges, "id").groupBy(F.spark_partition_id()).agg(*summary).collect()]
    mean, pieces = sum(p[2] for p in waiting) / ranges, []
    while waiting:
        first, last, rows = waiting.pop()
        if rows <= mean or first == last:
            pieces.append((first, last, rows))
            continue
        inside = keys.filter(F.col("id").between(first, last))
        frequent = inside.groupBy("id").count().agg(F.max_by("id", "count")).first()[0]
        waiting += [tuple(r)[1:] for r in inside.groupBy(F.signum(F.col("id") - frequent)).agg(*summary).collect()]
    pieces.sort()

    def joined(limit: float) -> list[tuple[int, int, int]]:
        found: list[tuple[int, int, int]] = []
        for first, last, rows in pieces:
            if found and found[-1][2] + rows <= limit:
                found[-1] = (found[-1][0], last, found[-1][2] + rows)
            else:
                found.append((first, last, rows))
        return found

    # Two neighbours always exceed the limit together, so twice the mean gives few enough ranges; try for less.
    limits = [mean * (1 + step / 32) for step in range(33)]
    return next((found for found in map(joined, limits) if len(found) <= ranges), joined(2 * mean))


def predicates_between(column: str, last_keys: list[int]) -> list[str]:
    """SQL predicates for the ranges that end with each of ``last_keys``; the last is open above, the first takes nulls."""
    if len(last_keys) < 2:
        return [f"{column} IS NULL OR {column} IS NOT NULL"]
    inner = [f"{column} > {low} AND {column} <= {high}" for low, high in zip(last_keys, last_keys[1:-1])]
    return [f"{column} <= {last_keys[0]} OR {column} IS NULL", *inner, f"{column} > {last_keys[-2]}"]


def scan_balanced(df: DataFrame, key: str, ranges: int = 16) -> DataFrame:
    """Every row of ``df`` once, with the ``range_no`` (from 1) that reads it."""
    number = F.lit(1)
    for i, predicate in enumerate(predicates_between(key, [last for _, last, _ in balanced_ranges(df, key, ranges)]), start=1):
        number = F.when(F.expr(predicate), i) if i == 1 else number.when(F.expr(predicate), i)
    return df.withColumn("range_no", number)


def read_jdbc_table(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
                    parts: int, properties: dict | None = None) -> DataFrame:
    """Read a database table in ``parts`` parallel key ranges (one task per range)."""
    return spark.read.jdbc(url, table, predicates=range_predicates(key, lower, upper, parts),
                           properties=properties or {})


def scan_in_ranges(df: DataFrame, key: str, lower: int, upper: int, parts: int) -> list[DataFrame]:
    """The same table as ``parts`` range-filtered reads (the shape of a parallel database read)."""
    return [df.filter(F.expr(p)) for p in range_predicates(key, lower, upper, parts)]
