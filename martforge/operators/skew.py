"""Looking up values for rows of which many share one key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than this share of the rows is looked up where its rows lie.
HOT_SHARE = 0.001


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """The keys that more than ``share`` of the rows have: at most ``1 / share``, however many rows there are."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    return [row[0] for row in counts.filter(F.col("count") > total * share).collect()]


def lookup_join(df: DataFrame, lookup: DataFrame, key: str, share: float = HOT_SHARE) -> DataFrame:
    """Left join of ``df`` with ``lookup``, which has one row for each ``key``, without gathering a frequent key in one task.

    The lookup rows of frequent keys are few and go to all tasks; their rows in
    ``df`` stay where they are, and so do rows without a key, which match
    nothing. All others are joined the usual way.
    """
    frequent = hot_keys(df, key, share)
    hot = F.col(key).isNull() | F.col(key).isin(frequent)
    few = lookup.filter(F.col(key).isin(frequent))
    return df.filter(hot).join(F.broadcast(few), key, "left").unionByName(df.filter(~hot).join(lookup, key, "left"))


def splittable(lookup: DataFrame, *key: str) -> DataFrame:
    """``lookup``, aggregated on the ``key`` it will be joined on, so that the join can still split the rows of a frequent key.

    Adaptive execution splits large partitions of a join only if both sides are
    shuffled for it, which an aggregate on the same key saves. Spreading
    ``lookup`` in another way first brings that shuffle back.
    """
    return lookup.repartition(F.xxhash64(*key))
