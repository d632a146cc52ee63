"""Surrogate keys: unique, dense, increasing in natural-key order, never reused.

New rows get ``start_after + rank`` where rank is their position in the
order of the given columns. A global ``row_number`` would pull every row into
one task, and ``monotonically_increasing_id`` alone leaves gaps that depend
on the layout. Instead the rows are range-partitioned on the order columns
(Spark samples the boundaries, so a hot leading column is still split by the
next one), numbered inside each partition, and shifted by the row counts of
the partitions before them. Those offsets, one row per partition, are joined
by broadcast.

The numbered rows are checkpointed to the session's checkpoint folder before
the counts are taken: range boundaries come from a sample, and a recomputed
upstream (after a lost executor, say) could sample differently. Pinning the
rows makes counts and row positions agree, and lets the job resume from the
checkpoint.

Where the caller knows that there are few rows, one task sorts and numbers them
as part of the caller's own write, without checkpoint or counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.config import checkpoint_dir

# Up to this many rows are numbered by one task.
SINGLE_TASK_ROWS = 500_000
_PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def assign_surrogate_keys(df: DataFrame, order_by: Sequence[str], key_column: str,
                          start_after: int | DataFrame = 0, partitions: int | None = None,
                          at_most: int | None = None) -> DataFrame:
    """Add ``key_column`` = ``start_after`` + 1, 2, ... in ``order_by`` order.

    ``start_after`` is a number, or the current table (its maximum
    ``key_column``, 0 when empty, then counts as rows before the first
    partition). ``order_by`` must identify rows uniquely for the
    numbering to be reproducible; the result does not depend on how the input
    is split. ``at_most`` is a known upper bound of the number of rows.
    """
    spark = df.sparkSession
    order = [F.col(c).asc_nulls_last() for c in order_by]
    local = F.lit((1 << _PARTITION_BITS) - 1)
    if at_most is not None and at_most <= SINGLE_TASK_ROWS:
        start = start_after.agg(F.coalesce(F.max(key_column), F.lit(0)).cast("long")).scalar() \
            if isinstance(start_after, DataFrame) else F.lit(start_after).cast("long")
        return df.repartition(1).sortWithinPartitions(*order) \
            .withColumn(key_column, F.monotonically_increasing_id().bitwiseAND(local) + 1 + start)
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(max(1, n), *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = numbered.groupBy(F.shiftright("_row_id", _PARTITION_BITS).alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    if isinstance(start_after, DataFrame):
        start = start_after.agg(F.coalesce(F.max(key_column), F.lit(0)).cast("long").alias("_n"))
    else:
        start = spark.range(1).select(F.lit(start_after).cast("long").alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.unionByName(start.select(F.lit(-1).cast("long").alias("_part"), "_n")) \
        .select("_part", F.sum("_n").over(earlier).alias("_offset"))
    return numbered.withColumn("_part", F.shiftright("_row_id", _PARTITION_BITS)).join(F.broadcast(offsets), "_part") \
        .withColumn(key_column, F.col("_offset") + F.col("_row_id").bitwiseAND(local) + 1).drop("_row_id", "_part", "_offset")
