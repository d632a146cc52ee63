"""Jobs: CSV interchange export, scan, and the typed staging load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from martforge import schemas
from martforge.config import DEFAULT_CUTOFF, new_work_dir
from martforge.jobs.common import sources
from martforge.operators import extracts as X
from martforge.sources import interchange as IO


def csv_export(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF,
               out_dir: str | None = None) -> DataFrame:
    """Write the product extract as interchange CSV; one row with the number of records written."""
    path = f"{(out_dir or new_work_dir(spark, 'csv')).rstrip('/')}/products"
    rows = IO.csv_export(X.extract_products(sources(spark, source_dir), cutoff), path)
    return spark.createDataFrame([(rows,)], StructType([StructField("rows", LongType())]))


def csv_scan(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Export the product extract as CSV and read it back by column name with the declared schema."""
    path = f"{new_work_dir(spark, 'csv')}/products"
    IO.csv_export(X.extract_products(sources(spark, source_dir), cutoff), path)
    return IO.csv_scan(spark, path, schemas.PRODUCT_EXTRACT)


def staging_load(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF,
                 out_dir: str | None = None) -> DataFrame:
    """Stage the header and line extracts through interchange CSV into typed tables; returns the headers.

    Both files are written first; both loads are then parsed strictly, and a
    bad value in either fails the whole staging step.
    """
    src = sources(spark, source_dir)
    root = (out_dir or new_work_dir(spark, "staging")).rstrip("/")
    IO.csv_export(X.extract_order_headers(src, cutoff), f"{root}/csv/headers")
    IO.csv_export(X.extract_order_items(src, cutoff), f"{root}/csv/items")
    headers, _lines = IO.staging_load(spark, [
        (f"{root}/csv/headers", schemas.STAGING_HEADERS, f"{root}/staging/headers"),
        (f"{root}/csv/items", schemas.STAGING_LINES, f"{root}/staging/items"),
    ])
    return headers
