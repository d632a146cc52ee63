"""Jobs: dimension loads over the current source (first loads into empty dimensions)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martforge import schemas
from martforge.config import DEFAULT_CUTOFF, DEFAULT_RUN_TS, new_work_dir
from martforge.jobs.common import sources
from martforge.operators import extracts as X
from martforge.operators.dimensions import (
    customer_incoming, customer_rows, populate_dim_date as add_order_days, product_updates, reseller_updates,
    salesperson_updates, scd2_merge, upsert_type1,
)
from martforge.operators.facts import lookup_surrogate_key as add_surrogate_key
from martforge.plans.store import MartStore


def dedupe_by_key(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """One customer row per customer id: the first by name, email, city, state, country (nulls last)."""
    return customer_rows(X.extract_customers(sources(spark, source_dir), cutoff))


def _load(spark: SparkSession, df: DataFrame, table: str, label: str) -> DataFrame:
    store = MartStore(spark, new_work_dir(spark, label))
    store.write_table(df, table, 1)
    return store.read(table, 1)


def upsert_dim_reseller(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Reseller dimension loaded from the reseller extract into an empty dimension."""
    spark_sources = sources(spark, source_dir)
    updates = reseller_updates(X.extract_resellers(spark_sources, cutoff))
    empty = spark.createDataFrame([], schemas.DIM_RESELLER)
    return _load(spark, upsert_type1(empty, updates, "reseller_pk", "reseller_sk"), "dim_reseller", "dim-reseller")


def upsert_dim_salesperson(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Salesperson dimension keyed by the natural id with a display name."""
    updates = salesperson_updates(X.extract_salespersons(sources(spark, source_dir), cutoff))
    empty = spark.createDataFrame([], schemas.DIM_SALESPERSON)
    return _load(spark, upsert_type1(empty, updates, "salesperson_pk"), "dim_salesperson", "dim-salesperson")


def dim_customer_first_load(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF,
                            run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """First Type 2 load of the customer dimension: one open version per ordering customer."""
    incoming = customer_incoming(X.extract_customers(sources(spark, source_dir), cutoff))
    empty = spark.createDataFrame([], schemas.DIM_CUSTOMER)
    return _load(spark, scd2_merge(empty, incoming, run_ts).table, "dim_customer", "dim-customer")


def populate_dim_date(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Date dimension with one row per distinct order day since the cutoff."""
    headers = X.qualifying_headers(sources(spark, source_dir), cutoff)
    empty = spark.createDataFrame([], schemas.DIM_DATE)
    return _load(spark, add_order_days(empty, headers), "dim_date", "dim-date")


def lookup_surrogate_key(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Order lines with the product dimension's surrogate key; unknown products keep a null key."""
    src = sources(spark, source_dir)
    products = product_updates(X.extract_products(src, cutoff))
    empty = spark.createDataFrame([], schemas.DIM_PRODUCT)
    dim = _load(spark, upsert_type1(empty, products, "product_pk", "product_sk"), "dim_product", "dim-product")
    lines = X.extract_order_items(src, cutoff)
    return add_surrogate_key(lines, dim, "product_id", "product_pk", "product_sk", frequent=True) \
        .select("order_detail_id", "product_id", "product_sk")
