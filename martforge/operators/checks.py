"""Integrity checks of the mart, returned as violation rows.

Parquet tables enforce no keys, so the constraints a relational mart would
enforce on write (primary keys, unique natural keys, required columns, one
current version per customer, foreign keys) are jobs that return the rows
breaking them. A load fails if any exist. Every check is an aggregation or an
anti-join over one key column, so it scales with the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns that must be unique and present.
PRIMARY_KEYS = [
    ("dim_date", "date_key"), ("dim_customer", "customer_sk"), ("dim_product", "product_sk"),
    ("dim_reseller", "reseller_sk"), ("dim_salesperson", "salesperson_pk"),
    ("fact_internet_sales", "sale_sk"), ("fact_reseller_sales", "sale_sk"),
    ("control_loads", "process_name"),
]
# Columns that must be unique where present.
UNIQUE_KEYS = [("dim_product", "product_pk"), ("dim_reseller", "reseller_pk")]
# Columns that must be present.
REQUIRED = [("dim_customer", "customer_pk"), ("dim_date", "date_actual")]

# (fact, key column, dimension, dimension key column)
FOREIGN_KEYS = [
    ("fact_internet_sales", "date_key", "dim_date", "date_key"),
    ("fact_internet_sales", "customer_sk", "dim_customer", "customer_sk"),
    ("fact_internet_sales", "product_sk", "dim_product", "product_sk"),
    ("fact_reseller_sales", "date_key", "dim_date", "date_key"),
    ("fact_reseller_sales", "reseller_sk", "dim_reseller", "reseller_sk"),
    ("fact_reseller_sales", "product_sk", "dim_product", "product_sk"),
]

KEY_VIOLATION_COLUMNS = ["table_name", "column_name", "check", "key_value", "n"]


def _entries(df: DataFrame, table: str, unique: list[str], required: list[str], current: str | None = None) -> DataFrame:
    """The values of each row that a rule of the table looks at: unique columns, current versions and missing values."""
    entry = lambda column, check, value: F.struct(F.lit(column).alias("column_name"), F.lit(check).alias("check"),
                                                  value.cast("string").alias("key_value"))
    found = [F.when(F.col(c).isNotNull(), entry(c, "duplicate", F.col(c))) for c in unique]
    found += [F.when(F.col(c).isNull(), entry(c, "null", F.lit(None))) for c in required]
    if current:
        found.append(F.when(F.col("is_current"), entry(current, "current", F.col(current))))
    return df.select(F.lit(table).alias("table_name"), F.array(*found).alias("values"))


def _violations(entries: list[DataFrame]) -> DataFrame:
    """Missing values and repeated ones, counted for all tables in one aggregation."""
    values = reduce(DataFrame.unionByName, entries).select("table_name", F.inline("values"))
    return values.filter("column_name is not null").groupBy("table_name", "column_name", "check", "key_value") \
        .agg(F.count(F.lit(1)).alias("n")).filter((F.col("check") == "null") | (F.col("n") > 1))


def check_keys(tables: dict) -> DataFrame:
    """Violations of primary keys, unique natural keys, required columns and single current versions."""
    rules = {table: ([], []) for table, _ in PRIMARY_KEYS if table in tables}
    for checked, kinds in ((PRIMARY_KEYS, (0, 1)), (UNIQUE_KEYS, (0,)), (REQUIRED, (1,))):
        for table, column in checked:
            for kind in kinds if table in rules else ():
                rules[table][kind].append(column)
    return _violations([_entries(tables[table], table, unique, required, "customer_pk" if table == "dim_customer" else None)
                        for table, (unique, required) in rules.items()])


def check_foreign_keys(tables: dict) -> DataFrame:
    """Fact rows whose non-null key has no dimension row. Null keys (lookup misses) are allowed.

    The facts' distinct keys are compared with all dimensions at once; the
    facts are read again only for keys that are missing there.
    """
    relations = [relation for relation in FOREIGN_KEYS if relation[0] in tables]
    uses = []
    for fact in dict.fromkeys(relation[0] for relation in relations):
        keys = [F.struct(F.lit(column).alias("column_name"), F.lit(dim).alias("dim"), F.col(column).cast("long").alias("key_value"))
                for name, column, dim, _ in relations if name == fact]
        uses.append(tables[fact].select(F.lit(fact).alias("table_name"), "sale_sk", F.inline(F.array(*keys))).filter("key_value is not null"))
    uses = reduce(DataFrame.unionByName, uses)
    known = reduce(DataFrame.unionByName, [tables[dim].select(F.lit(dim).alias("dim"), F.col(key).cast("long").alias("key_value"))
                                           for dim, key in dict.fromkeys(relation[2:] for relation in relations)])
    missing = uses.select("dim", "key_value").distinct().join(known, ["dim", "key_value"], "left_anti")
    return uses.join(missing, ["dim", "key_value"], "left_semi").select("table_name", "column_name", "sale_sk", "key_value")


def check_appended_facts(previous_facts: dict, appended: dict, tables: dict) -> DataFrame:
    """Checks for one run's appended fact rows, without re-reading the whole fact tables.

    Facts only grow and dimension keys are never removed, so rows checked by
    earlier runs stay valid. The new rows' ``sale_sk`` must be present,
    unique among themselves and above every earlier key. ``previous_facts``
    holds each fact's largest earlier key, or its earlier rows, of which only
    that key is read.
    """
    parts = [_violations([_entries(rows, fact, ["sale_sk"], ["sale_sk"]) for fact, rows in appended.items()])]
    for fact, rows in appended.items():
        earlier = previous_facts[fact]
        largest = earlier.agg(F.max("sale_sk")).scalar() if isinstance(earlier, DataFrame) else F.lit(earlier)
        parts.append(rows.filter(F.col("sale_sk") <= largest).select(
            F.lit(fact).alias("table_name"), F.lit("sale_sk").alias("column_name"), F.lit("duplicate").alias("check"),
            F.col("sale_sk").cast("string").alias("key_value"), F.lit(1).cast("long").alias("n")))
    return reduce(DataFrame.unionByName, parts)


def check_type2_versions(dim: DataFrame, key: str = "customer_pk") -> DataFrame:
    """Per-key problems of a Type 2 dimension: two_current, no_current, overlap, gap, flag.

    Overlap and gap are found by ordering each key's versions by start date
    and comparing neighbours (a key has a handful of versions).
    """
    from pyspark.sql import Window

    per_key = dim.groupBy(key).agg(F.count_if(F.col("is_current")).alias("currents"))
    two_current = per_key.filter(F.col("currents") > 1).select(key, F.lit("two_current").alias("problem"))
    no_current = per_key.filter(F.col("currents") == 0).select(key, F.lit("no_current").alias("problem"))
    flag = dim.filter((F.col("is_current") & F.col("end_date").isNotNull())
                      | (~F.col("is_current") & F.col("end_date").isNull())) \
        .select(key, F.lit("flag").alias("problem"))
    w = Window.partitionBy(key).orderBy(F.col("start_date"), F.col("end_date").asc_nulls_last())
    ordered = dim.select(key, "start_date", "end_date",
                         F.max(F.coalesce("end_date", F.lit("9999-12-31").cast("timestamp")))
                         .over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_end"))
    overlap = ordered.filter(F.col("_prev_end") > F.col("start_date")).select(key, F.lit("overlap").alias("problem"))
    starts = dim.groupBy(F.col(key).alias("_k"), F.col("start_date").alias("_s")).agg(F.count(F.lit(1)).alias("_versions"))
    closed = dim.filter(F.col("end_date").isNotNull()).select(key, "start_date", "end_date")
    # A version that ends where it starts needs another one that starts there.
    follows = (closed[key] == starts["_k"]) & (closed["end_date"] == starts["_s"]) \
        & ((closed["start_date"] != closed["end_date"]) | (starts["_versions"] > 1))
    gap = closed.join(starts, follows, "left_anti") \
        .select(key, F.lit("gap").alias("problem"))
    return reduce(DataFrame.unionByName, [two_current, no_current, overlap, gap, flag]).distinct()
