"""Jobs: the source scan and the six extracts over a folder of source tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.config import DEFAULT_CUTOFF
from martforge.jobs.common import sources
from martforge.operators import extracts as X
from martforge.sources.scan import scan_balanced, scan_order_headers


def source_scan(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Every stored order-header row dated on or after the cutoff, unchanged (copies kept)."""
    return scan_order_headers(sources(spark, source_dir), cutoff)


def balanced_source_scan(spark: SparkSession, source_dir: str, ranges: int = 16) -> DataFrame:
    """The order lines read in key ranges of about equal size: what each range held."""
    lines = scan_balanced(sources(spark, source_dir).order_details.select("sales_order_id"), "sales_order_id", ranges)
    return lines.groupBy("range_no").agg(F.min("sales_order_id").alias("first_id"), F.max("sales_order_id").alias("last_id"),
                                         F.count(F.lit(1)).alias("rows"))


def extract_order_headers(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Qualifying headers with the customer's store, in the staging header layout, by order date."""
    return X.extract_order_headers(sources(spark, source_dir), cutoff).orderBy("order_date", "order_id")


def extract_order_items(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Lines of qualifying orders, one per line id."""
    return X.extract_order_items(sources(spark, source_dir), cutoff)


def extract_customers(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Flattened customer attributes for customers who ordered since the cutoff."""
    return X.extract_customers(sources(spark, source_dir), cutoff)


def extract_products(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Sold products with category and list price."""
    return X.extract_products(sources(spark, source_dir), cutoff)


def extract_resellers(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Distinct (store, name, customer territory) of qualifying orders."""
    return X.extract_resellers(sources(spark, source_dir), cutoff)


def extract_salespersons(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Salespeople named on qualifying orders."""
    return X.extract_salespersons(sources(spark, source_dir), cutoff)
