"""Jobs: column normalisers applied to the text header extract and to source tables.

Each job lists the distinct values found in the data next to what the
normaliser makes of them, which is how a data team reviews a cleaning rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.config import new_work_dir
from martforge.functions import normalize as N
from martforge.jobs.common import sources
from martforge.operators.quarantine import split_header_text
from martforge.operators.typing import HEADER_TEXT_TYPES, normalize_table as normalize_columns
from martforge.schemas import HEADER_TEXT_COLUMNS

ID_COLUMNS = ["order_id", "customer_id", "store_id", "sales_person_id", "billtoaddressid", "shiptoaddressid"]
TIME_COLUMNS = ["order_date", "created_at"]
MONEY_COLUMNS = ["subtotal", "taxamt", "freight", "totaldue"]


def _values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values (null included) found in any of ``columns``."""
    stacked = reduce(DataFrame.union, [df.select(F.col(c).alias("value")) for c in columns])
    return stacked.distinct()


def _header_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return sources(spark, source_dir).table("header_extract_text")


def date_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integer yyyymmdd calendar key of each order's wall-clock day."""
    headers = sources(spark, source_dir).order_headers.dropDuplicates(["sales_order_id"])
    return headers.select("sales_order_id", N.date_key("order_date").alias("date_key"))


def full_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display name of each person."""
    persons = sources(spark, source_dir).table("persons")
    return persons.select("business_entity_id", N.full_name("first_name", "last_name").alias("full_name"))


def blank_to_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address city in its comparison form ('' for null) and its stored form (null for '')."""
    addresses = sources(spark, source_dir).table("addresses")
    return addresses.select("address_id", N.blank_as_empty("city").alias("city_compare"),
                            N.blank_to_null("city").alias("city_stored"))


def normalize_int(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct id texts of the header extract and the ids they read as (junk → 0)."""
    values = _values(_header_text(spark, source_dir), ID_COLUMNS)
    return values.select("value", N.normalize_int("value").alias("result"))


def normalize_bool(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct online-flag texts and the booleans they read as."""
    values = _values(_header_text(spark, source_dir), ["online_order"])
    return values.select("value", N.normalize_bool_text("value").alias("result"))


def normalize_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct time texts and the wall-clock timestamps they read as."""
    values = _values(_header_text(spark, source_dir), TIME_COLUMNS)
    return values.select("value", N.normalize_timestamp("value").alias("result"))


def excel_serial_to_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct time texts that are plain decimal numbers, read as spreadsheet day serials."""
    values = _values(_header_text(spark, source_dir), TIME_COLUMNS) \
        .filter(N.is_plain_decimal("value"))
    return values.select("value", N.excel_serial_to_timestamp(N.strip_space("value")).alias("result"))


def normalize_decimal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct amount texts and the decimal(18,4) values they read as."""
    values = _values(_header_text(spark, source_dir), MONEY_COLUMNS)
    return values.select("value", N.normalize_decimal("value").alias("result"))


def normalize_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct texts of the header extract in value form and in interchange (marker) form."""
    values = _values(_header_text(spark, source_dir), HEADER_TEXT_COLUMNS)
    as_value = N.null_from_marker("value")
    return values.select("value", as_value.alias("as_value"), N.null_to_marker(as_value).alias("as_marker"))


def normalize_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The text header extract typed column by column into the staging header schema."""
    typed = normalize_columns(_header_text(spark, source_dir), **HEADER_TEXT_TYPES)
    return typed.select(*HEADER_TEXT_COLUMNS)


def quarantine_bad_header_text(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows of the text header extract holding values that cannot be typed, with the bad columns named.

    Writes the typed clean rows to ``<out_dir>/staging_headers`` and the bad
    rows to ``<out_dir>/quarantine_headers``, and returns the quarantine table.
    """
    out_dir = (out_dir or new_work_dir(spark, "quarantine")).rstrip("/")
    split = split_header_text(_header_text(spark, source_dir))
    split.clean.write.mode("overwrite").parquet(f"{out_dir}/staging_headers")
    split.quarantined.write.mode("overwrite").parquet(f"{out_dir}/quarantine_headers")
    return spark.read.parquet(f"{out_dir}/quarantine_headers")
