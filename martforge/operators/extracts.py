"""The six extracts of a load: headers, lines, customers, products, resellers, salespeople.

Each extract takes the order-date cutoff ``cutoff`` (inclusive) and keeps
data related to orders dated on or after it. Each is one lazy plan:
the cutoff filter reaches the Parquet scan, only the columns used are read,
and membership tests ("customers who ordered", "products that were sold")
are left-semi joins against pre-aggregated key sets, so a hot key is
combined map-side before any shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.config import DEFAULT_CUTOFF
from martforge.functions.normalize import truncate_to_second, wall_clock
from martforge.sources.tables import Sources


def qualifying_headers(sources: Sources, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Order header rows dated on or after the cutoff (repeated deliveries kept)."""
    return sources.order_headers.filter(F.col("order_date") >= wall_clock(cutoff))


def qualifying_order_ids(sources: Sources, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    return qualifying_headers(sources, cutoff).select("sales_order_id").distinct()


def distinct_headers(headers: DataFrame) -> DataFrame:
    """One row per order id. Repeated header rows are exact copies, so any copy will do."""
    return headers.dropDuplicates(["sales_order_id"])


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per order line id. Repeated line rows are exact copies.

    The order id is part of the key (a line never changes order), so after a
    join on the order id the de-duplication needs no further shuffle.
    """
    return lines.dropDuplicates(["sales_order_id", "sales_order_detail_id"])


def header_layout(headers: DataFrame, accounts: DataFrame, keep: tuple = ()) -> DataFrame:
    """Order headers (one row per order) with the customer's store, in the staging header layout.

    ``keep`` names extra columns to carry along (such as an arrival time).
    """
    stores = accounts.select("customer_id", "store_id")
    return headers.join(stores, "customer_id", "left").select(*keep,
        F.col("sales_order_id").alias("order_id"),
        "order_date",
        F.col("online_order_flag").alias("online_order"),
        "customer_id",
        "store_id",
        "sales_person_id",
        F.col("bill_to_address_id").alias("billtoaddressid"),
        F.col("ship_to_address_id").alias("shiptoaddressid"),
        F.col("sub_total").alias("subtotal"),
        F.col("tax_amt").alias("taxamt"),
        "freight",
        F.col("total_due").alias("totaldue"),
        truncate_to_second("modified_date").alias("created_at"),
    )


def line_layout(lines: DataFrame, keep: tuple = ()) -> DataFrame:
    """Order lines (one row per line) in the staging line layout, with ``keep`` columns carried along."""
    return lines.select(*keep,
        F.col("sales_order_id").alias("order_id"),
        F.col("sales_order_detail_id").alias("order_detail_id"),
        "product_id", "unit_price", "order_qty", "line_total",
    )


def extract_order_headers(sources: Sources, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Qualifying order headers with the customer's store, in the staging header layout."""
    headers = distinct_headers(qualifying_headers(sources, cutoff))
    return header_layout(headers, sources.table("customer_accounts"))


def extract_order_items(sources: Sources, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Lines of qualifying orders in the staging line layout (one row per line id)."""
    lines = sources.order_details.select(
        "sales_order_id", "sales_order_detail_id", "product_id", "unit_price", "order_qty", "line_total")
    qualifying = lines.join(qualifying_order_ids(sources, cutoff), "sales_order_id", "left_semi")
    return line_layout(distinct_lines(qualifying))


def ordering_customer_ids(sources: Sources, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    return qualifying_headers(sources, cutoff).select("customer_id").distinct()


def extract_customers(sources: Sources, cutoff: datetime = DEFAULT_CUTOFF, customers: DataFrame | None = None) -> DataFrame:
    """Flattened customer attributes of customers who ordered since the cutoff.

    ``customers`` holds their ``customer_id`` where the caller has staged them.
    Several rows per customer when the person has several emails or addresses.
    Text is returned as stored. E-mails are the array ``email_addresses`` of
    ``persons``, or the rows (``business_entity_id``, ``email_address``) of a
    source table of that name, as relational sources have it.
    """
    accounts = sources.table("customer_accounts").select("customer_id", "person_id") \
        .join(customers or ordering_customer_ids(sources, cutoff), "customer_id", "left_semi")
    persons = sources.spread("persons").select(
        F.col("business_entity_id").alias("person_id"),
        F.col("business_entity_id").alias("person_key"),
        "first_name", "last_name", *([] if "email_addresses" in sources.tables else ["email_addresses"]))
    addresses = sources.spread("addresses").select(
        F.col("business_entity_id").alias("person_key"), "city", "state_province_id")
    provinces = sources.lookup("state_provinces").select(
        "state_province_id", F.col("name").alias("state"), F.col("country_name").alias("country"))
    named = accounts.join(persons, "person_id", "left")
    if "email_addresses" in sources.tables:
        emails = sources.table("email_addresses").select(F.col("business_entity_id").alias("person_key"), F.col("email_address").alias("email"))
        named = named.join(emails, "person_key", "left")
    else:
        named = named.withColumn("email", F.explode_outer("email_addresses"))
    flat = (
        named.select("customer_id", "person_key", "first_name", "last_name", "email")
        .join(addresses, "person_key", "left")
        .join(provinces, "state_province_id", "left")
    )
    columns = ["customer_id", "first_name", "last_name", "email", "city", "state", "country"]
    # Tasks of the joins are cut by the size of their keys. Whole rows are far wider, so they are dealt anew before
    # they are compared; otherwise one task would hold those of all its customers.
    return flat.select(*columns).repartition(*columns).distinct()


def sold_product_ids(sources: Sources, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    lines = sources.order_details.select("sales_order_id", "product_id")
    return lines.join(qualifying_order_ids(sources, cutoff), "sales_order_id", "left_semi") \
        .select("product_id").distinct()


def extract_products(sources: Sources, cutoff: datetime = DEFAULT_CUTOFF, sold: DataFrame | None = None) -> DataFrame:
    """Sold products with their category name and list price (null category if unclassified).

    ``sold`` holds their ``product_id`` where the caller has staged the lines.
    """
    products = sources.table("products").select("product_id", "name", "list_price", "product_subcategory_id")
    categories = sources.lookup("product_subcategories").select("product_subcategory_id", "category_name")
    return (
        products.join(sold or sold_product_ids(sources, cutoff), "product_id", "left_semi")
        .join(categories, "product_subcategory_id", "left")
        .select("product_id", F.col("name").alias("product_name"),
                F.col("category_name").alias("category"), "list_price")
    )


def extract_resellers(sources: Sources, cutoff: datetime = DEFAULT_CUTOFF, customers: DataFrame | None = None) -> DataFrame:
    """Distinct (store, store name, customer territory) of qualifying orders, storeless rows included.

    The territory is the ordering account's, so a store may appear with several.
    Headers are first reduced to their distinct customers, or ``customers`` holds their ``customer_id``.
    """
    customers = customers or ordering_customer_ids(sources, cutoff)
    accounts = sources.table("customer_accounts").select("customer_id", "store_id", "territory_id")
    stores = sources.table("stores").select(F.col("business_entity_id").alias("store_id"),
                                            F.col("name").alias("store_name"))
    territories = sources.lookup("sales_territories").select("territory_id", F.col("name").alias("territory"))
    return (
        customers.join(accounts, "customer_id", "left")
        .join(stores, "store_id", "left")
        .join(territories, "territory_id", "left")
        .select("store_id", "store_name", "territory")
        .distinct()
    )


def extract_salespersons(sources: Sources, cutoff: datetime = DEFAULT_CUTOFF, named: DataFrame | None = None) -> DataFrame:
    """Salespeople named on qualifying orders, with first and last name as stored.

    ``named`` holds their ``sales_person_id`` where the caller has staged the headers.
    """
    named = named or qualifying_headers(sources, cutoff).select("sales_person_id").distinct()
    staff = sources.lookup("sales_staff")
    return staff.join(named, staff.business_entity_id == named.sales_person_id, "left_semi").select(
        F.col("business_entity_id").alias("salesperson_id"),
        F.col("first_name").alias("FirstName"),
        F.col("last_name").alias("LastName"),
    )
