"""Sales facts from header and line streams whose matching rows arrive at most some days apart.

The bound lets Spark forget: a line waits for its header, and a header for its
lines, only as long as they may still meet. A line whose time runs out is put
aside in a table of its own. Arrival times decide, not batches, so the result is
the same however the streams are cut and wherever they were restarted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martforge.config import DEFAULT_CUTOFF
from martforge.functions.normalize import wall_clock
from martforge.operators.extracts import header_layout, line_layout
from martforge.operators.facts import fact_rows
from martforge.plans.store import MartStore
from martforge.streaming.facts import append_batch

MAX_GAP_DAYS = 400
# Rows may arrive out of order by less than this; equal times at the end of a batch need some.
DISORDER = "1 day"
USED = ["order_id", "order_detail_id", "product_id", "unit_price", "order_qty", "line_total", "_header_order", "order_date",
        "online_order", "customer_id", "store_id", "subtotal", "taxamt", "freight", "totaldue"]
PARTIES = {"internet": ("fact_internet_sales", "dim_customer"), "reseller": ("fact_reseller_sales", "dim_reseller")}


def lines_with_headers(headers: DataFrame, lines: DataFrame, accounts: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Each line once: with its header's columns if the two arrived within ``max_gap_days``, with nulls if that time is over.

    ``modified_date`` is the arrival time of both streams. The bound is
    included, and either side may come first.
    """
    def arrived(df: DataFrame, column: str, key: str) -> DataFrame:
        return df.withColumn(column, F.col("modified_date").cast("timestamp")).withWatermark(column, DISORDER) \
            .dropDuplicatesWithinWatermark([key])

    left = line_layout(arrived(lines, "_line_arrival", "sales_order_detail_id"), keep=("_line_arrival",))
    right = header_layout(arrived(headers, "_header_arrival", "sales_order_id"), accounts, keep=("_header_arrival",)) \
        .withColumnRenamed("order_id", "_header_order")
    gap = F.expr(f"INTERVAL {int(max_gap_days)} DAYS")
    meets = (F.col("order_id") == F.col("_header_order")) & (F.col("_line_arrival") >= F.col("_header_arrival") - gap) \
        & (F.col("_line_arrival") <= F.col("_header_arrival") + gap)
    return left.join(right, meets, "left")


def unmatched_path(store: MartStore) -> str:
    return f"{store.root}/unmatched_lines"


def start_bounded_sales(joined: DataFrame, mart_dir: str, stream: str, checkpoint_path: str,
                        cutoff: datetime = DEFAULT_CUTOFF) -> StreamingQuery:
    """Append the stream of ``lines_with_headers`` to both facts of a mart, and lines without a header to ``unmatched_lines``.

    A batch that is repeated after a restart replaces what it wrote before.
    Its joined lines are first written to a folder of the stream, as three
    tables are made from them and each would join the whole state again.
    """
    def append(rows: DataFrame, batch: int) -> None:
        store = MartStore(rows.sparkSession, mart_dir)
        run, joined_path = store.last_run(), f"{store.root}/joined_lines/stream={stream}"
        rows.write.mode("overwrite").parquet(joined_path)
        rows = store.spark.read.parquet(joined_path)
        rows.filter("_header_order is null").select("order_id", "order_detail_id", "product_id", "unit_price", "order_qty", "line_total") \
            .write.mode("overwrite").parquet(f"{unmatched_path(store)}/stream={stream}/batch={batch}")
        matched = rows.filter(F.col("order_date") >= wall_clock(cutoff))
        for channel, (table, party) in PARTIES.items():
            facts = fact_rows(matched, matched, channel, store.read("dim_product", run), store.read(party, run),
                              line_join=lambda lines, routed: routed)
            append_batch(facts, store, table, stream, batch)

    # Other columns needn't be kept while a row waits.
    return joined.select(*USED).writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_path) \
        .outputMode("append").trigger(availableNow=True).start()
