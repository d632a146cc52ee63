"""Header streams: landing with late-order flags, daily totals under late data, text validation.

Every query here writes through a Parquet sink or through ``foreachBatch``
into a folder named by the batch id, so a batch replayed after a restart
rewrites the same folder and nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martforge.functions.normalize import date_key
from martforge.operators.quarantine import split_header_text
from martforge.operators.sequence import flag_late_arrivals

# How late a header may arrive after its order date.
ALLOWED_LATENESS = "400 days"


def _trigger(writer, available_now: bool, processing_time: str | None):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")


# -- landing with late flags ---------------------------------------------------

def start_header_landing(headers: DataFrame, sink_path: str, checkpoint_path: str,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Land each dated order header once (repeated deliveries dropped), in arrival order."""
    landed = headers.filter(F.col("order_date").isNotNull()).dropDuplicates(["sales_order_id"]) \
        .select("sales_order_id", "order_date", "modified_date")
    writer = landed.writeStream.format("parquet").option("checkpointLocation", checkpoint_path) \
        .outputMode("append")
    return _trigger(writer, available_now, processing_time).start(sink_path)


def late_order_flags(landed: DataFrame) -> DataFrame:
    """Landed headers with ``late``: an earlier arrival carries a later order date."""
    return flag_late_arrivals(landed, "modified_date", "order_date", "late") \
        .select("sales_order_id", "order_date", "modified_date", "late")


# -- daily totals under late data ----------------------------------------------

def daily_totals_stream(headers: DataFrame, lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """Running per-day order counts and totals; state for a day is dropped once no row can still reach it.

    Repeated deliveries are dropped within the lateness bound, and a row up to
    ``lateness`` late still counts in its own day.
    """
    dated = headers.filter(F.col("order_date").isNotNull()) \
        .withColumn("_event", F.col("order_date").cast("timestamp")) \
        .withWatermark("_event", lateness) \
        .dropDuplicatesWithinWatermark(["sales_order_id"])
    per_day = dated.groupBy(F.window("_event", "1 day").alias("_day"), date_key("order_date").alias("date_key")) \
        .agg(F.count(F.lit(1)).alias("orders"),
             F.count_if(F.col("online_order_flag").eqNullSafe(True)).alias("online_orders"),
             F.sum("total_due").cast("decimal(28,4)").alias("total_due"))
    return per_day.select("date_key", "orders", "online_orders", "total_due")


class DailyTotalsSink:
    """Merge updated days into a versioned totals table: ``<root>/batch=<id>`` holds every day after batch id.

    Each batch reads only the newest earlier version (found by listing the
    version folders), replaces the days the batch updated, and writes the
    result under its own batch id, so a replayed batch rewrites the same folder.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _versions(self, spark: SparkSession) -> list[int]:
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory()]
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch="))

    def latest(self, spark: SparkSession) -> DataFrame:
        versions = self._versions(spark)
        if not versions:
            raise ValueError(f"no daily totals under {self.root}")
        return spark.read.parquet(f"{self.root}/batch={versions[-1]}")

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        earlier = [v for v in self._versions(spark) if v < batch_id]
        merged = updates
        if earlier:
            previous = spark.read.parquet(f"{self.root}/batch={earlier[-1]}")
            merged = previous.join(updates.select("date_key"), "date_key", "left_anti").unionByName(updates)
        merged.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")


def start_daily_totals(headers: DataFrame, root: str, checkpoint_path: str, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    writer = daily_totals_stream(headers).writeStream.outputMode("update") \
        .option("checkpointLocation", checkpoint_path).foreachBatch(DailyTotalsSink(root))
    return _trigger(writer, available_now, processing_time).start()


# -- validation of text header extracts -----------------------------------------

class ValidationSink:
    """Write each batch's typed clean rows and quarantined rows under folders named by the batch id."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        split = split_header_text(batch)
        split.clean.write.mode("overwrite").parquet(f"{self.root}/clean/batch={batch_id}")
        split.quarantined.write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={batch_id}")


def start_header_text_validation(texts: DataFrame, root: str, checkpoint_path: str, available_now: bool = True,
                                 processing_time: str | None = None) -> StreamingQuery:
    writer = texts.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(ValidationSink(root))
    return _trigger(writer, available_now, processing_time).start()
