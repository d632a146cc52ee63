"""Reports over the mart and over the source: sales summaries, data-quality findings.

All are aggregations or anti-joins, planned with partial (map-side)
aggregation so a hot key (the product on a tenth of all lines, the storeless
reseller group) is combined before it is shuffled. Header amounts repeat on
every line of an order in the facts; wherever they are summed, each order is
first reduced to one row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.config import checkpoint_dir
from martforge.functions.normalize import wall_clock
from martforge.operators.dedupe import first_by_key

def per_order(fact: DataFrame, keys: list[str], amounts: list[str]) -> DataFrame:
    """One row per (keys, sale_pk): the order's header amounts (equal on all its lines),
    its line count and its line revenue. The first of a two-level aggregation."""
    return fact.groupBy(*keys, "sale_pk").agg(
        *[F.first(a).alias(a) for a in amounts],
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("_revenue"))


def internet_sales_by_month_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Quantity, line revenue and orders per (year, month, product category)."""
    categories = dim_product.select("product_sk", F.col("product_category").alias("category"))
    rows = fact.join(categories, "product_sk", "left").select(
        (F.col("date_key") / 10000).cast("int").alias("year"),
        ((F.col("date_key") / 100).cast("int") % 100).alias("month"),
        "category", "sale_pk", "quantity", (F.col("quantity") * F.col("unit_price")).alias("revenue"))
    return rows.groupBy("year", "month", "category").agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("revenue").cast("decimal(38,4)").alias("line_revenue"),
        F.countDistinct("sale_pk").alias("orders"))


def reseller_sales_by_territory_year(fact: DataFrame, dim_reseller: DataFrame) -> DataFrame:
    """Orders, header totals (once per order) and line revenue per (year, territory)."""
    territories = dim_reseller.select("reseller_sk", F.col("country").alias("territory"))
    rows = fact.join(territories, "reseller_sk", "left") \
        .withColumn("year", (F.col("date_key") / 10000).cast("int"))
    return per_order(rows, ["year", "territory"], ["total"]).groupBy("year", "territory").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total").cast("decimal(28,4)").alias("order_total"),
        F.sum("_revenue").cast("decimal(38,4)").alias("line_revenue"))


def daily_order_totals(fact: DataFrame) -> DataFrame:
    """Per day: orders, lines, and header amounts summed once per order."""
    amounts = ["subtotal", "tax", "freight", "total"]
    return per_order(fact, ["date_key"], amounts).groupBy("date_key").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_lines").cast("bigint").alias("lines"),
        *[F.sum(a).cast("decimal(28,4)").alias(a) for a in amounts])


def top_products_by_revenue(lines: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by line revenue (ties by smaller id), with their names.

    Revenue per product is aggregated first (one row per product), so only
    the ranking of that small table is global.
    """
    revenue = lines.groupBy("product_id").agg(
        F.sum("line_total").cast("decimal(28,4)").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    ranked = revenue.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc()))
    names = products.select("product_id", F.col("name").alias("product_name"))
    return ranked.join(names, "product_id", "left").select(
        rank.cast("int").alias("rank"), "product_id", "product_name", "revenue", "lines")


def customer_order_summary(headers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per ordering customer: first and last order, orders, online orders, total spent, known account."""
    orders = headers.filter(F.col("order_date").isNotNull()).dropDuplicates(["sales_order_id"])
    summary = orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("online_order_flag").eqNullSafe(True)).alias("online_orders"),
        F.sum("total_due").cast("decimal(28,4)").alias("total_due"))
    known = accounts.select("customer_id", F.lit(True).alias("known"))
    return summary.join(known, "customer_id", "left").select(
        "customer_id", "first_order", "last_order", "orders", "online_orders", "total_due",
        F.coalesce("known", F.lit(False)).alias("known"))


def salesperson_sales_summary(headers_extract: DataFrame, dim_salesperson: DataFrame) -> DataFrame:
    """Orders and total due per salesperson named on orders, with the dimension's name (null if absent)."""
    per_person = headers_extract.filter(F.col("sales_person_id").isNotNull()).groupBy("sales_person_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("totaldue").cast("decimal(28,4)").alias("totaldue"))
    names = dim_salesperson.select(F.col("salesperson_pk").alias("sales_person_id"), "salesperson_name")
    return per_person.join(names, "sales_person_id", "left") \
        .select("sales_person_id", "salesperson_name", "orders", "totaldue")


def approx_distinct_customers_per_month(headers: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per month (yyyymm)."""
    dated = headers.filter(F.col("order_date").isNotNull())
    month = (F.year("order_date") * 100 + F.month("order_date")).alias("month")
    return dated.groupBy(month).agg(
        F.approx_count_distinct("customer_id", relative_error).cast("double").alias("customers"))


def approx_order_total_quantiles(headers: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of order totals per channel (online, offline, unknown), rank error 1/accuracy."""
    orders = headers.filter(F.col("order_date").isNotNull()).dropDuplicates(["sales_order_id"])
    channel = (F.when(F.col("online_order_flag"), F.lit("online"))
               .when(~F.col("online_order_flag"), F.lit("offline")).otherwise(F.lit("unknown")))
    values = orders.groupBy(channel.alias("channel")).agg(
        F.percentile_approx(F.col("total_due").cast("double"), list(quantiles), accuracy).alias("values"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return values.select("channel", F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("value")))
                         .alias("z")).select("channel", F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def approx_top_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of distinct order lines, with their line counts.

    Counts are exact (a distinct count per product, combined map-side). A
    line id belongs to one product, so the total is the sum of the per-product
    counts: the per-product table (one row per product) is checkpointed and
    the lines are aggregated only once.
    """
    checkpoint_dir(lines.sparkSession)
    per_product = lines.groupBy("product_id").agg(F.countDistinct("sales_order_detail_id").alias("lines")) \
        .checkpoint(eager=True)
    total = per_product.agg(F.sum("lines")).first()[0] or 0
    return per_product.filter(F.col("lines") >= F.lit(share * total)) \
        .select("product_id", F.col("lines").cast("double").alias("lines"))


ROUTES = ["internet_only", "reseller_only", "both", "neither"]


def channel_routing_summary(headers_extract: DataFrame, lines_extract: DataFrame) -> DataFrame:
    """Lines per route: internet only, reseller only, both facts or neither."""
    online = F.col("online_order").eqNullSafe(True)
    store = F.col("store_id").isNotNull()
    route = (F.when(online & ~store, "internet_only").when(~online & store, "reseller_only")
             .when(online & store, "both").otherwise("neither"))
    counted = lines_extract.join(headers_extract.select("order_id", route.alias("route")), "order_id") \
        .groupBy("route").agg(F.count(F.lit(1)).alias("lines"))
    all_routes = lines_extract.sparkSession.createDataFrame([(r,) for r in ROUTES], "route string")
    return all_routes.join(F.broadcast(counted), "route", "left") \
        .select("route", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


def header_line_reconciliation(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose header subtotal differs from the sum of their distinct lines' totals."""
    orders = headers.select("sales_order_id", "sub_total").dropDuplicates(["sales_order_id"])
    per_order_lines = lines.dropDuplicates(["sales_order_id", "sales_order_detail_id"]).groupBy("sales_order_id") \
        .agg(F.sum("line_total").cast("decimal(28,4)").alias("lines_total"), F.count(F.lit(1)).alias("lines"))
    joined = orders.join(per_order_lines, "sales_order_id", "left").select(
        "sales_order_id", "sub_total",
        F.coalesce("lines_total", F.lit(0).cast("decimal(28,4)")).alias("lines_total"),
        F.coalesce("lines", F.lit(0).cast("bigint")).alias("lines"))
    return joined.filter(F.col("sub_total") != F.col("lines_total")).withColumn(
        "difference", (F.col("sub_total") - F.col("lines_total")).cast("decimal(29,4)"))


def orphan_order_report(headers: DataFrame, lines: DataFrame, cutoff: datetime) -> DataFrame:
    """Qualifying headers without lines, and line orders with no header at all."""
    line_orders = lines.groupBy("sales_order_id").agg(
        F.countDistinct("sales_order_detail_id").alias("lines"))
    all_headers = headers.select("sales_order_id").distinct()
    qualifying = headers.filter(F.col("order_date") >= wall_clock(cutoff)).select("sales_order_id").distinct()
    without_lines = qualifying.join(line_orders, "sales_order_id", "left_anti").select(
        F.lit("header_without_lines").alias("kind"), "sales_order_id", F.lit(0).cast("bigint").alias("lines"))
    without_header = line_orders.join(all_headers, "sales_order_id", "left_anti").select(
        F.lit("lines_without_header").alias("kind"), "sales_order_id", "lines")
    return without_lines.unionByName(without_header)


def unknown_member_report(headers_extract: DataFrame, lines_extract: DataFrame, mart: dict) -> DataFrame:
    """Natural keys whose dimension lookup failed in the facts, with the fact rows left without a key."""
    parts = []
    for fact, routed in (("internet", F.col("online_order").eqNullSafe(True)),
                         ("reseller", F.col("store_id").isNotNull())):
        rows = lines_extract.join(headers_extract.filter(routed).select("order_id", "customer_id", "store_id"),
                                  "order_id")
        lookups = [("product", "product_id", mart["dim_product"].select(F.col("product_pk").alias("_k")))]
        if fact == "internet":
            lookups.append(("customer", "customer_id", mart["dim_customer"].filter("is_current")
                            .select(F.col("customer_pk").alias("_k"))))
        else:
            lookups.append(("reseller", "store_id", mart["dim_reseller"].select(F.col("reseller_pk").alias("_k"))))
        for dimension, natural, keys in lookups:
            missed = rows.filter(F.col(natural).isNotNull()).join(keys, F.col(natural) == keys["_k"], "left_anti")
            parts.append(missed.groupBy(F.col(natural).alias("natural_key")).agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(fact).alias("fact"), F.lit(dimension).alias("dimension"),
                                 "natural_key", "rows"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def late_arriving_orders(headers: DataFrame, bookmark: datetime) -> DataFrame:
    """Orders dated before the bookmark but entered or changed on or after it."""
    b = wall_clock(bookmark)
    late = headers.filter((F.col("order_date") < b) & (F.col("modified_date") >= b)) \
        .dropDuplicates(["sales_order_id"])
    days = F.timestamp_diff("DAY", F.col("order_date"), F.col("modified_date"))
    return late.select("sales_order_id", "order_date", "modified_date", days.cast("int").alias("days_late"))


def duplicate_delivery_report(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Keys delivered more than once, how often, and whether every copy is identical (nulls equal)."""
    def report(df: DataFrame, table: str, key: str) -> DataFrame:
        repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
        whole = F.struct(*df.columns)
        return df.join(repeated, key).groupBy(key, "copies").agg(F.min(whole).eqNullSafe(F.max(whole)).alias("identical")) \
            .select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"), "copies", "identical")
    return report(headers, "order_headers", "sales_order_id") \
        .unionByName(report(lines, "order_details", "sales_order_detail_id"))


def customer_extract_fanout(customers_extract: DataFrame) -> DataFrame:
    """Customers with several extract rows, and how many distinct emails and cities they carry."""
    return customers_extract.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("email").alias("emails"),
        F.countDistinct("city").alias("cities")).filter(F.col("rows") > 1)


def reseller_territory_conflicts(resellers_extract: DataFrame) -> DataFrame:
    """Stores seen with several territories (null counts), and the territory the dimension keeps."""
    stores = resellers_extract.filter(F.col("store_id").isNotNull())
    counts = stores.groupBy("store_id").agg(
        (F.countDistinct("territory") + F.max(F.col("territory").isNull().cast("int"))).alias("territories"))
    kept = first_by_key(stores, "store_id", ["store_name", "territory"]) \
        .select("store_id", F.col("territory").alias("kept_territory"))
    return counts.filter(F.col("territories") > 1).join(kept, "store_id", "left")


def store_name_collisions(stores: DataFrame) -> DataFrame:
    """Store names (exact text) held by two or more store ids."""
    return stores.filter(F.col("name").isNotNull()).groupBy("name").agg(
        F.countDistinct("business_entity_id").alias("stores"),
        F.min("business_entity_id").alias("min_id"), F.max("business_entity_id").alias("max_id")) \
        .filter(F.col("stores") > 1)


def customer_history_asof(dim_customer: DataFrame, at: datetime) -> DataFrame:
    """Each customer's version in force at ``at`` (start <= at < end, open end for current)."""
    t = F.lit(at).cast("timestamp")
    valid = (F.col("start_date") <= t) & (F.col("end_date").isNull() | (t < F.col("end_date")))
    return dim_customer.filter(valid).select("customer_pk", "customer_sk", "city")



def salesperson_quota_attainment(headers_extract: DataFrame, staff: DataFrame) -> DataFrame:
    """Per salesperson and order year: orders, sales (total due), the salesperson's quota and its attainment.

    Salespeople named on orders but missing from the staff table keep their
    rows with a null quota; attainment is sales over quota, null without a
    positive quota.
    """
    per_year = headers_extract.filter(F.col("sales_person_id").isNotNull() & F.col("order_date").isNotNull()) \
        .groupBy("sales_person_id", F.year("order_date").alias("year")) \
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("totaldue").cast("decimal(28,4)").alias("sales"))
    quotas = staff.select(F.col("business_entity_id").alias("sales_person_id"), "sales_quota")
    joined = per_year.join(quotas, "sales_person_id", "left")
    attainment = F.when(F.col("sales_quota") > 0, F.col("sales").cast("double") / F.col("sales_quota").cast("double"))
    return joined.select("sales_person_id", "year", "orders", "sales", "sales_quota",
                         F.round(attainment, 6).alias("attainment"))


def internet_sales_by_country(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Internet customers, orders and line revenue per order year and customer country."""
    countries = dim_customer.select("customer_sk", "country")
    rows = fact.join(countries, "customer_sk", "left") \
        .withColumn("year", (F.col("date_key") / 10000).cast("int"))
    return rows.groupBy("year", "country").agg(
        F.countDistinct("customer_sk").alias("customers"), F.countDistinct("sale_pk").alias("orders"),
        F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,4)").alias("line_revenue"))
