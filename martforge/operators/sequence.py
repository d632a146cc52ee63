"""Order-dependent flags computed without pulling a table into one task.

``max_before`` gives each row the largest value among rows that come
strictly earlier in a given order (a running maximum that excludes ties).
The rows are range-partitioned on the order column, each partition computes
its own running maximum, and the maxima of the partitions before it (one
number per partition, collected to the driver) are folded in. Equal order
values always share a partition, so ties never see each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.config import checkpoint_dir


def max_before(df: DataFrame, order_column: str, value_column: str, out: str,
               partitions: int | None = None) -> DataFrame:
    """Add ``out`` = max of ``value_column`` over rows with a strictly smaller ``order_column``.

    ``order_column`` is a timestamp (or timestamp_ntz); rows with a null order
    value get a null ``out``. The range-partitioned rows are checkpointed so
    that the per-partition maxima and the rows agree even if a task is re-run.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = max(1, partitions or int(spark.conf.get("spark.sql.shuffle.partitions")))
    key = F.unix_micros(F.col(order_column).cast("timestamp"))
    staged = (df.withColumn("_order", key)
              .repartitionByRange(n, F.col("_order").asc_nulls_last())
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    # One row for each partition, so small enough to broadcast and for a window over all of it.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = staged.filter(F.col("_order").isNotNull()).groupBy("_part").agg(F.max(value_column).alias("_max")) \
        .select("_part", F.max("_max").over(earlier).alias("_before"))
    frame = Window.partitionBy("_part").orderBy("_order").rangeBetween(Window.unboundedPreceding, -1)
    within = F.max(value_column).over(frame)
    combined = F.when(F.col("_order").isNotNull(), F.greatest(within, "_before"))
    return staged.join(F.broadcast(before), "_part", "left").withColumn(out, combined) \
        .select(*df.columns, out)


def flag_late_arrivals(df: DataFrame, arrival_column: str = "modified_date", event_column: str = "order_date",
                       out: str = "late") -> DataFrame:
    """``late`` = some row that arrived strictly earlier carries a strictly later event time.

    That is exactly the row an event-time bookmark, advanced by the earlier
    arrivals, would skip.
    """
    with_prefix = max_before(df, arrival_column, event_column, "_latest_before")
    late = F.coalesce(F.col(event_column) < F.col("_latest_before"), F.lit(False))
    return with_prefix.withColumn(out, late).drop("_latest_before")
