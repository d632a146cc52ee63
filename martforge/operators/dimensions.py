"""Dimension loads: Type 1 upsert, Type 2 history, date dimension.

Each load is a pure function from the current table and the incoming rows to
the next table. The caller writes the result to a new location (a table is
never overwritten while it is being read), so a failed load leaves the
current table untouched.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions.normalize import blank_as_empty, blank_to_null, date_key, iso_weekday, full_name
from martforge.operators.dedupe import first_by_key
from martforge.operators.keys import assign_surrogate_keys

# Attributes a customer version is compared on; null and '' compare equal.
CUSTOMER_TRACKED = ["customer_name", "email", "city", "state", "country"]
# Attributes stored with '' turned into null (customer_name keeps '').
CUSTOMER_BLANK_AS_NULL = ["email", "city", "state", "country"]


def upsert_type1(current: DataFrame, updates: DataFrame, key: str, surrogate: str | None = None,
                 at_most: int | None = None) -> DataFrame:
    """Type 1 upsert on the natural ``key``.

    New keys are inserted (with fresh surrogate keys after the current
    maximum, in key order); matched keys take every incoming value, nulls
    included, and keep their surrogate key; keys absent from ``updates`` stay.
    Columns of ``current`` that ``updates`` does not carry are kept as they
    were for matched keys and null for new ones. ``updates`` must hold one
    row per key; ``at_most`` is an upper bound of their number, if known.
    """
    columns = current.columns
    carried = [c for c in columns if c not in updates.columns and c != surrogate]
    incoming = updates.select(key, *[c for c in updates.columns if c != key and c in columns]) \
        .withColumn("_incoming", F.lit(True))
    old = current.select(*[F.col(c).alias(f"_old_{c}") for c in columns])
    joined = old.join(incoming, old[f"_old_{key}"] == incoming[key], "full_outer")
    matched = F.col("_incoming").isNotNull()

    def value(c: str) -> Column:
        if c == surrogate or c in carried:
            return F.col(f"_old_{c}")
        if c == key:
            return F.coalesce(F.col(key), F.col(f"_old_{key}"))
        return F.when(matched, F.col(c)).otherwise(F.col(f"_old_{c}"))

    if surrogate is None:
        return joined.select(*[value(c).alias(c) for c in columns])
    existing = joined.filter(F.col(f"_old_{key}").isNotNull()).select(*[value(c).alias(c) for c in columns])
    new_rows = joined.filter(F.col(f"_old_{key}").isNull()) \
        .select(*[(F.col(c) if c in updates.columns else F.lit(None).cast(current.schema[c].dataType)).alias(c)
                  for c in columns if c != surrogate])
    numbered = assign_surrogate_keys(new_rows, [key], surrogate, start_after=current, at_most=at_most)
    return existing.unionByName(numbered.select(*columns))


def product_updates(products_extract: DataFrame) -> DataFrame:
    """Product extract → dimension rows (one per product, first by attributes)."""
    rows = products_extract.select(
        F.col("product_id").alias("product_pk"), "product_name",
        F.col("category").alias("product_category"), "list_price")
    return first_by_key(rows, "product_pk", ["product_name", "product_category", "list_price"])


def reseller_updates(resellers_extract: DataFrame, null_store_key: int | None = None) -> DataFrame:
    """Reseller extract → dimension rows: one per store, territory stored as country.

    Storeless rows are dropped, unless ``null_store_key`` is given: they then
    become one reseller with that key (all storeless orders share it).
    """
    store = F.col("store_id")
    if null_store_key is not None:
        store = F.coalesce(store, F.lit(null_store_key).cast("long"))
    rows = resellers_extract.select(
        store.alias("reseller_pk"), F.col("store_name").alias("reseller_name"),
        F.col("territory").alias("country")).filter(F.col("reseller_pk").isNotNull())
    return first_by_key(rows, "reseller_pk", ["reseller_name", "country"])


def salesperson_updates(salespersons_extract: DataFrame) -> DataFrame:
    """Salesperson extract → dimension rows keyed by the natural id with a display name."""
    rows = salespersons_extract.select(
        F.col("salesperson_id").alias("salesperson_pk"),
        full_name("FirstName", "LastName").alias("salesperson_name"))
    return first_by_key(rows, "salesperson_pk", ["salesperson_name"])


def customer_rows(customers_extract: DataFrame) -> DataFrame:
    """Customer extract → one row per customer with a display name, first by attributes."""
    rows = customers_extract.select(
        "customer_id", full_name("first_name", "last_name").alias("customer_name"),
        "email", "city", "state", "country")
    return first_by_key(rows, "customer_id", ["customer_name", "email", "city", "state", "country"])


def _changed(new_prefix: str, old_prefix: str, tracked: Sequence[str]) -> Column:
    diffs = [blank_as_empty(F.col(f"{new_prefix}{c}")) != blank_as_empty(F.col(f"{old_prefix}{c}"))
             for c in tracked]
    result = diffs[0]
    for d in diffs[1:]:
        result = result | d
    return result


def classify_changes(current: DataFrame, incoming: DataFrame, key: str = "customer_pk",
                     tracked: Sequence[str] = tuple(CUSTOMER_TRACKED)) -> DataFrame:
    """Incoming rows with ``change`` = 'new', 'changed' or 'unchanged' against the current versions.

    Only current versions are compared, so a key never matches two versions.
    Null and '' are equal; any other difference (case, white space, accent
    form) counts.
    """
    open_versions = current.filter(F.col("is_current")).select(
        F.col(key).alias("_cur_key"), *[F.col(c).alias(f"_cur_{c}") for c in tracked])
    joined = incoming.join(open_versions, incoming[key] == open_versions["_cur_key"], "left")
    change = (F.when(F.col("_cur_key").isNull(), F.lit("new"))
              .when(_changed("", "_cur_", tracked), F.lit("changed"))
              .otherwise(F.lit("unchanged")))
    return joined.withColumn("change", change)


@dataclass
class Type2Result:
    """Next version of a Type 2 dimension, with the versions it closed and opened."""

    table: DataFrame
    closed: DataFrame
    inserted: DataFrame


def scd2_merge(current: DataFrame, incoming: DataFrame, run_ts: datetime, key: str = "customer_pk",
               surrogate: str = "customer_sk", tracked: Sequence[str] = tuple(CUSTOMER_TRACKED),
               blank_as_null: Sequence[str] = tuple(CUSTOMER_BLANK_AS_NULL),
               at_most: int | None = None) -> Type2Result:
    """Type 2 load: close changed current versions and open versions for new and changed keys.

    ``incoming`` holds one row per key with the tracked attributes. A closed
    version gets ``end_date = run_ts`` and ``is_current = false``; the new
    version starts at the same ``run_ts``, so versions neither overlap nor
    leave gaps. Closed versions are never touched again, keys absent from
    ``incoming`` stay current, and new versions are numbered after the
    current maximum surrogate key in key order. ``at_most`` is an upper bound
    of the number of incoming rows, if known.
    """
    run = F.lit(run_ts).cast("timestamp")
    classified = classify_changes(current, incoming, key, tracked)
    to_open = classified.filter(F.col("change") != "unchanged")
    changed_keys = classified.filter(F.col("change") == "changed") \
        .select(F.col(key).alias("_closing"), F.lit(True).alias("_close"))

    closing = current.join(changed_keys, current[key] == changed_keys["_closing"], "left")
    close_now = F.coalesce(F.col("_close"), F.lit(False)) & F.col("is_current")
    next_current = closing.select(*[
        (F.when(close_now, run).otherwise(F.col("end_date")) if c == "end_date"
         else F.when(close_now, F.lit(False)).otherwise(F.col("is_current")) if c == "is_current"
         else F.col(c)).alias(c)
        for c in current.columns])
    closed = closing.filter(close_now).select(surrogate, key, run.alias("end_date"),
                                               F.lit(False).alias("is_current"))

    opened = to_open.select(
        key, *[(blank_to_null(c) if c in blank_as_null else F.col(c)).alias(c) for c in tracked],
        run.alias("start_date"), F.lit(None).cast("timestamp").alias("end_date"),
        F.lit(True).alias("is_current"))
    numbered = assign_surrogate_keys(opened, [key], surrogate, start_after=current, at_most=at_most)
    table = next_current.unionByName(numbered.select(*current.columns))
    return Type2Result(table=table, closed=closed, inserted=numbered.select(*current.columns))


def customer_incoming(customers_extract: DataFrame) -> DataFrame:
    """Customer extract → Type 2 input rows keyed by ``customer_pk``."""
    return customer_rows(customers_extract).withColumnRenamed("customer_id", "customer_pk")


def date_rows(order_dates: DataFrame, column: str = "order_date") -> DataFrame:
    """One date-dimension row per distinct non-null day of ``column``."""
    days = order_dates.select(F.to_date(F.col(column)).alias("date_actual")) \
        .filter(F.col("date_actual").isNotNull()).distinct()
    return days.select(
        date_key("date_actual").alias("date_key"), "date_actual",
        F.year("date_actual").cast("smallint").alias("year"),
        F.quarter("date_actual").cast("smallint").alias("quarter"),
        F.month("date_actual").cast("smallint").alias("month"),
        F.dayofmonth("date_actual").cast("smallint").alias("day"),
        iso_weekday("date_actual").cast("smallint").alias("weekday"),
    )


def populate_dim_date(current: DataFrame, order_dates: DataFrame, column: str = "order_date") -> DataFrame:
    """Existing date rows plus one row per new order day; days without orders are not filled."""
    new_days = date_rows(order_dates, column).join(current.select("date_key"), "date_key", "left_anti")
    return current.unionByName(new_days.select(*current.columns))
