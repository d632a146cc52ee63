"""Load control: bookmarks and the cutoffs they give the next run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.config import DEFAULT_CUTOFF
from martforge.functions.normalize import wall_clock


def incremental_cutoffs(control: DataFrame, process_names: list[str], default: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Next extract cutoff per process: its bookmark (``last_run``, read as wall-clock UTC), or ``default``.

    A process without a control row, or with a null bookmark, starts from the
    far-past default. The cutoff is inclusive.
    """
    wanted = control.sparkSession.createDataFrame([(p,) for p in process_names], "process_name string")
    bookmarks = control.groupBy("process_name").agg(F.max("last_run").alias("last_run"))
    return wanted.join(bookmarks, "process_name", "left").select(
        "process_name",
        F.coalesce(F.col("last_run").cast("timestamp_ntz"), wall_clock(default)).alias("cutoff"))


def orders_selected(headers: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Distinct orders each process's next run would select (order_date >= its cutoff).

    The cutoffs are one per process, a handful of scalars; all processes are
    counted in a single aggregation pass over the headers.
    """
    rows = cutoffs.collect()
    counts = [F.countDistinct(F.when(F.col("order_date") >= wall_clock(r["cutoff"]), F.col("sales_order_id")))
              .alias(f"_n{i}") for i, r in enumerate(rows)]
    if not rows:
        return cutoffs.withColumn("selected", F.lit(0).cast("bigint"))
    totals = headers.agg(*counts).first()
    result = [(r["process_name"], r["cutoff"], int(totals[f"_n{i}"])) for i, r in enumerate(rows)]
    return headers.sparkSession.createDataFrame(result, "process_name string, cutoff timestamp_ntz, selected bigint")
