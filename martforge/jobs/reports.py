"""Jobs: sales reports over a loaded mart and data-quality reports over the source."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martforge.config import DEFAULT_CUTOFF
from martforge.jobs.common import first_load_tables, sources
from martforge.jobs.dimensions import upsert_dim_salesperson
from martforge.operators import extracts as X
from martforge.operators import reports as R


def internet_sales_by_month_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Internet quantity, line revenue and orders per month and product category."""
    mart = first_load_tables(spark, source_dir)
    return R.internet_sales_by_month_category(mart["fact_internet_sales"], mart["dim_product"])


def reseller_sales_by_territory_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reseller orders, order totals (once per order) and line revenue per year and territory."""
    mart = first_load_tables(spark, source_dir)
    return R.reseller_sales_by_territory_year(mart["fact_reseller_sales"], mart["dim_reseller"])


def daily_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Internet orders, lines and header amounts (once per order) per day."""
    return R.daily_order_totals(first_load_tables(spark, source_dir)["fact_internet_sales"])


def top_products_by_revenue(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The ten products with the most line revenue over qualifying orders."""
    src = sources(spark, source_dir)
    return R.top_products_by_revenue(X.extract_order_items(src, cutoff), src.table("products"))


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ordering customer's first and last order, order counts, online orders and total spent."""
    src = sources(spark, source_dir)
    return R.customer_order_summary(src.order_headers, src.table("customer_accounts"))


def salesperson_sales_summary(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Offline orders and total due per salesperson, with the dimension's name where known."""
    headers = X.extract_order_headers(sources(spark, source_dir), cutoff)
    return R.salesperson_sales_summary(headers, upsert_dim_salesperson(spark, source_dir, cutoff))


def approx_distinct_customers_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per month (about 1% relative error)."""
    return R.approx_distinct_customers_per_month(sources(spark, source_dir).order_headers)


def approx_order_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per sales channel."""
    return R.approx_order_total_quantiles(sources(spark, source_dir).order_headers)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on at least 1% of order lines, with their line counts."""
    return R.approx_top_products(sources(spark, source_dir).order_details)


def channel_routing_summary(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Qualifying lines by the facts they reach: internet only, reseller only, both or neither."""
    src = sources(spark, source_dir)
    return R.channel_routing_summary(X.extract_order_headers(src, cutoff), X.extract_order_items(src, cutoff))


def header_line_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose header subtotal disagrees with the sum of their line totals."""
    src = sources(spark, source_dir)
    return R.header_line_reconciliation(src.order_headers, src.order_details)


def orphan_order_report(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Qualifying headers without lines, and lines whose order has no header."""
    src = sources(spark, source_dir)
    return R.orphan_order_report(src.order_headers, src.order_details, cutoff)


def unknown_member_report(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Natural keys whose dimension lookup failed in the facts of a first load."""
    src = sources(spark, source_dir)
    mart = first_load_tables(spark, source_dir, cutoff)
    return R.unknown_member_report(X.extract_order_headers(src, cutoff), X.extract_order_items(src, cutoff), mart)


def late_arriving_orders(spark: SparkSession, source_dir: str, bookmark: datetime = datetime(2024, 1, 1)) -> DataFrame:
    """Orders dated before the bookmark but entered or changed after it."""
    return R.late_arriving_orders(sources(spark, source_dir).order_headers, bookmark)


def duplicate_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header and line keys delivered more than once, and whether their copies agree."""
    src = sources(spark, source_dir)
    return R.duplicate_delivery_report(src.order_headers, src.order_details)


def customer_extract_fanout(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Customers with several extract rows (several emails or addresses)."""
    return R.customer_extract_fanout(X.extract_customers(sources(spark, source_dir), cutoff))


def reseller_territory_conflicts(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Stores seen with several territories, and the territory the reseller dimension keeps."""
    return R.reseller_territory_conflicts(X.extract_resellers(sources(spark, source_dir), cutoff))


def store_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store names shared by several store ids."""
    return R.store_name_collisions(sources(spark, source_dir).table("stores"))


def salesperson_quota_attainment(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Yearly sales of each salesperson against their quota."""
    src = sources(spark, source_dir)
    return R.salesperson_quota_attainment(X.extract_order_headers(src, cutoff), src.table("sales_staff"))


def internet_sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Internet customers, orders and line revenue per year and customer country, from the mart."""
    mart = first_load_tables(spark, source_dir)
    return R.internet_sales_by_country(mart["fact_internet_sales"], mart["dim_customer"])
