"""Jobs: products and customers over time, and groups of customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.config import new_work_dir
from martforge.jobs.common import first_load_tables, sources
from martforge.jobs.dimensions import dim_customer_first_load
from martforge.operators import extracts as X
from martforge.operators import history as H
from martforge.plans.customer_history import CustomerHistory
from martforge.sources.tables import read_table


def dim_product_type2(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension with a version for every change of list price or category."""
    src = sources(spark, source_dir)
    path = f"{new_work_dir(spark, 'dim-product')}/dim_product_type2"
    H.product_versions(src, X.extract_products(src), read_table(spark, source_dir, "product_changes")).write.parquet(path)
    return spark.read.parquet(path)


def sales_at_list_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charges against list prices in force at the order date, per year and category."""
    src = sources(spark, source_dir)
    return H.sales_at_list_price(X.extract_order_headers(src), X.extract_order_items(src), dim_product_type2(spark, source_dir))


def customer_fact_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Internet fact lines with the customer's name, e-mail and home at the order date."""
    src, mart = sources(spark, source_dir), first_load_tables(spark, source_dir)
    versions = H.customer_versions(src, mart["dim_customer"], read_table(spark, source_dir, "customer_changes"))
    return H.customers_at_order_date(mart["fact_internet_sales"], X.extract_order_headers(src), mart["dim_customer"], versions)


def customer_history_late_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension after changes that arrived in two loads, each spread over all times."""
    src = sources(spark, source_dir)
    history = CustomerHistory(spark, new_work_dir(spark, "customer-history"))
    history.start(dim_customer_first_load(spark, source_dir))
    changes = read_table(spark, source_dir, "customer_changes")
    for remainder in (0, 1):
        history.load(src, changes.filter(F.abs(F.col("change_id") % 2) == remainder))
    return history.versions()


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each first-order month come back later, and what they spend."""
    mart = first_load_tables(spark, source_dir)
    return H.cohort_retention(mart["fact_internet_sales"], mart["dim_customer"])


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that belong together through shared persons or e-mail addresses."""
    src = sources(spark, source_dir)
    return H.customer_identity_groups(src.table("customer_accounts"), src.table("persons"))
