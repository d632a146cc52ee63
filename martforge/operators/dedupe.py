"""Keep one whole row per key, chosen deterministically.

The choice is the first row when ordered by the given columns ascending
(nulls last), with the rest of the row as the final tie-break. It is an
aggregation, ``min`` of a struct, not a window: Spark combines each key's
rows map-side before the shuffle, so a key holding a third of the table
never lands whole in one task. All output columns come from one input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``key``: the first by ``order_by`` ascending, nulls last."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    sort_fields = []
    for i, name in enumerate(order_by):
        sort_fields.append(F.col(name).isNull().alias(f"_null{i}"))
        sort_fields.append(F.col(name).alias(f"_value{i}"))
    payload = [F.col(c).alias(c) for c in list(order_by) + rest]
    best = F.min(F.struct(*sort_fields, F.struct(*payload).alias("_row"))).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in list(order_by) + rest]) \
        .select(*df.columns)
