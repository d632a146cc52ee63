"""Values as they were at an earlier time: versions built from change tables, and lookups at an order's date."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.normalize import blank_to_null, full_name, strip_space, wall_clock
from martforge.operators.components import connected_components
from martforge.operators.keys import assign_surrogate_keys
from martforge.sources.tables import Sources

# Start of a product's first version: before any order.
FIRST_VALID = datetime(2000, 1, 1)


def latest_per_instant(changes: DataFrame, key: str) -> DataFrame:
    """Of a key's changes with equal ``modified_date`` the one with the largest ``change_id``."""
    rest = [c for c in changes.columns if c not in (key, "modified_date")]
    return changes.groupBy(key, "modified_date").agg(F.max(F.struct("change_id", *[c for c in rest if c != "change_id"])).alias("_last")) \
        .select(key, "modified_date", "_last.*")


def product_versions(sources: Sources, products: DataFrame, changes: DataFrame) -> DataFrame:
    """A version of each of ``products`` (the product extract) for every change of list price or category."""
    categories = sources.lookup("product_subcategories").select("product_subcategory_id", F.col("category_name").alias("product_category"))
    start = wall_clock(FIRST_VALID)
    first = products.select("product_id", start.alias("start_date"), F.col("category").alias("product_category"), "list_price")
    later = latest_per_instant(changes.filter(F.col("modified_date") > start), "product_id") \
        .join(products.select("product_id"), "product_id", "left_semi").join(categories, "product_subcategory_id", "left") \
        .select("product_id", F.col("modified_date").alias("start_date"), "product_category", "list_price")
    by_time = Window.partitionBy("product_id").orderBy("start_date")
    values = F.struct("product_category", "list_price")
    versions = first.unionByName(later).withColumn("_before", F.lag(values).over(by_time)) \
        .filter(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(values)) \
        .withColumn("end_date", F.lead("start_date").over(by_time)).withColumn("is_current", F.col("end_date").isNull())
    named = versions.join(products.select("product_id", "product_name"), "product_id").withColumnRenamed("product_id", "product_pk")
    return assign_surrogate_keys(named, ["product_pk", "start_date"], "product_sk").select(
        "product_sk", "product_pk", "product_name", "product_category", "list_price", "start_date", "end_date", "is_current")


def in_force(at: str, start: str = "start_date", end: str = "end_date") -> Column:
    """Whether a version holds at the time ``at``; an open end never passes."""
    return (F.col(start) <= F.col(at)) & (F.col(end).isNull() | (F.col(at) < F.col(end)))


def sales_at_list_price(headers: DataFrame, lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Per year and category, what order lines were charged against the list price in force at the order date."""
    dated = lines.join(headers.select("order_id", "order_date"), "order_id")
    periods = versions.select("product_pk", "product_category", "list_price", "start_date", "end_date")
    priced = dated.join(periods, (F.col("product_id") == F.col("product_pk")) & in_force("order_date"), "left")
    known = F.col("list_price").isNotNull()
    amount = lambda value: F.coalesce(F.sum(F.when(known, value)), F.lit(0)).cast("decimal(38,4)")
    return priced.groupBy(F.year("order_date").alias("year"), F.col("product_category").alias("category")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~known).alias("unpriced_lines"),
        amount(F.col("order_qty") * F.col("list_price")).alias("list_value"), amount(F.col("line_total")).alias("charged")) \
        .withColumn("price_ratio", F.when(F.col("list_value") != 0, F.col("charged").cast("double") / F.col("list_value").cast("double")))


def changed_customers(sources: Sources, changes: DataFrame) -> DataFrame:
    """Customer changes in the attributes of the dimension, with ``valid_from`` and ``change_id``."""
    places = sources.lookup("state_provinces").select("state_province_id", F.col("name").alias("state"), F.col("country_name").alias("country"))
    return changes.join(places, "state_province_id", "left").select(
        F.col("customer_id").alias("customer_pk"), full_name("first_name", "last_name").alias("customer_name"),
        blank_to_null("email").alias("email"), blank_to_null("city").alias("city"), "state", "country",
        F.col("modified_date").alias("valid_from"), "change_id")


def customer_versions(sources: Sources, dim_customer: DataFrame, changes: DataFrame) -> DataFrame:
    """Each customer's attributes over time: the dimension's row first, then one version for each change."""
    columns = ["customer_pk", "customer_name", "email", "city", "state", "country", "valid_from"]
    first = dim_customer.withColumn("valid_from", F.lit(None).cast("timestamp_ntz")).select(*columns)
    later = changed_customers(sources, latest_per_instant(changes, "customer_id")).select(*columns)
    known = first.unionByName(later.join(dim_customer.select("customer_pk"), "customer_pk", "left_semi"))
    by_time = Window.partitionBy("customer_pk").orderBy(F.col("valid_from").asc_nulls_first())
    return known.withColumn("_until", F.lead("valid_from").over(by_time))


def customers_at_order_date(fact: DataFrame, headers: DataFrame, dim_customer: DataFrame, versions: DataFrame) -> DataFrame:
    """Internet fact lines with the customer version in force at the order's date."""
    dates = headers.select(F.col("order_id").alias("sale_pk"), "order_date")
    lines = fact.select("order_detail_id", "sale_pk", "date_key", "customer_sk").join(dates, "sale_pk") \
        .join(dim_customer.select("customer_sk", F.col("customer_pk").alias("_customer")), "customer_sk", "left")
    holds = (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("order_date"))) \
        & (F.col("_until").isNull() | (F.col("order_date") < F.col("_until")))
    return lines.join(versions, (F.col("_customer") == F.col("customer_pk")) & holds, "left").select(
        "order_detail_id", "sale_pk", "date_key", "customer_pk", "customer_name", "email", "city", "state", "country", "valid_from")


def cohort_retention(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Customers of each first-order month who order again in later months, and what they spend."""
    month = F.trunc(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"), "month")
    orders = fact.join(dim_customer.select("customer_sk", "customer_pk"), "customer_sk") \
        .groupBy("customer_pk", "sale_pk").agg(F.min(month).alias("month"), F.max("total").alias("total"))
    # A customer has few orders, so its months are summed before cohorts are.
    months = orders.groupBy("customer_pk", "month").agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("total"))
    firsts = months.groupBy("customer_pk").agg(F.min("month").alias("cohort"))
    sizes = firsts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return months.join(firsts, "customer_pk") \
        .groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_since")) \
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), F.sum("total").cast("decimal(28,4)").alias("total")) \
        .join(sizes, "cohort").select("cohort", "months_since", "cohort_size", "customers", "orders", "total")


def customer_identity_groups(accounts: DataFrame, persons: DataFrame) -> DataFrame:
    """The group of each account: all that share a person or an e-mail address, directly or through others."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    emails = persons.select(F.col("business_entity_id").alias("person_id"), F.explode("email_addresses").alias("email")) \
        .select("person_id", F.translate(strip_space("email"), capitals, capitals.lower()).alias("email")).filter("email <> ''")
    people = accounts.filter("person_id is not null").select("customer_id", "person_id")
    shared = people.select("customer_id", F.col("person_id").cast("string").alias("value"), F.lit("person").alias("kind")) \
        .union(people.join(emails, "person_id").select("customer_id", F.col("email"), F.lit("email")))
    first = shared.groupBy("kind", "value").agg(F.min("customer_id").alias("first"))
    edges = shared.join(first, ["kind", "value"]).select(F.col("customer_id").alias("a"), F.col("first").alias("b")).distinct()
    grouped = accounts.select("customer_id").join(connected_components(edges).withColumnRenamed("id", "customer_id"), "customer_id", "left") \
        .select("customer_id", F.coalesce("component", "customer_id").alias("group_id"))
    return grouped.join(grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts")), "group_id") \
        .select("customer_id", "group_id", "accounts")
