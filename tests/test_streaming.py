"""Streaming fact load: out-of-order, repeated deliveries and a restart give the batch result once."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F
from martforge.sources.tables import Sources
from martforge.streaming.headers import DailyTotalsSink, start_daily_totals

COLUMNS = ["sale_pk", "order_detail_id", "date_key", "customer_sk", "product_sk", "quantity", "unit_price",
           "subtotal", "tax", "freight", "total"]


def split_into_files(spark, df, folder, parts, seed, by=None):
    """Write ``df`` as Parquet files, one per later arrival: ``parts`` random groups, or groups by ``by``."""
    staging = f"{tempfile.mkdtemp(prefix='split-')}/files"
    part = by if by is not None else (F.rand(seed) * parts).cast("int")
    df.withColumn("_part", part).write.partitionBy("_part").parquet(staging)
    files = []
    for root, _, names in sorted(os.walk(staging)):
        files += [os.path.join(root, n) for n in sorted(names) if n.endswith(".parquet")]
    os.makedirs(folder, exist_ok=True)
    return files


def test_daily_totals_stream_matches_batch(spark, sf001):
    src = Sources.from_dir(spark, sf001)
    landing = tempfile.mkdtemp(prefix="landing-")
    # Rows arrive in modified-date order (one file per year of arrival); the first file comes again at the end.
    files = split_into_files(spark, src.order_headers, f"{landing}/h", 0, 0, by=F.year("modified_date"))
    work = tempfile.mkdtemp(prefix="stream-")
    for i, f in enumerate(files + files[:1]):
        shutil.copy(f, f"{landing}/h/part-{i:03d}.parquet")
        headers = spark.readStream.schema(src.order_headers.schema).parquet(f"{landing}/h")
        start_daily_totals(headers, f"{work}/totals", f"{work}/checkpoint").awaitTermination()
    got = sorted(tuple(r) for r in DailyTotalsSink(f"{work}/totals").latest(spark).collect())
    orders = src.order_headers.filter("order_date IS NOT NULL").dropDuplicates(["sales_order_id"])
    expected = orders.groupBy((F.year("order_date") * 10000 + F.month("order_date") * 100
                               + F.dayofmonth("order_date")).cast("int").alias("date_key")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("online_order_flag").eqNullSafe(True)).alias("online"),
        F.sum("total_due").cast("decimal(28,4)").alias("total"))
    assert got == sorted(tuple(r) for r in expected.collect())
