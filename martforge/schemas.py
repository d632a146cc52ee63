"""Declared schemas of the staging extracts and of the mart tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, IntegerType, LongType, ShortType, StringType,
    StructField, StructType, TimestampNTZType, TimestampType,
)

MONEY = DecimalType(18, 4)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Staged order headers, in the column order of the interchange files.
STAGING_HEADERS = _schema(
    ("order_id", LongType()), ("order_date", TimestampNTZType()), ("online_order", BooleanType()),
    ("customer_id", LongType()), ("store_id", LongType()), ("sales_person_id", LongType()),
    ("billtoaddressid", LongType()), ("shiptoaddressid", LongType()),
    ("subtotal", MONEY), ("taxamt", MONEY), ("freight", MONEY), ("totaldue", MONEY),
    ("created_at", TimestampNTZType()),
)

# Staged order lines.
STAGING_LINES = _schema(
    ("order_id", LongType()), ("order_detail_id", LongType()), ("product_id", LongType()),
    ("unit_price", MONEY), ("order_qty", IntegerType()), ("line_total", MONEY),
)

CUSTOMER_EXTRACT = _schema(
    ("customer_id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
    ("email", StringType()), ("city", StringType()), ("state", StringType()), ("country", StringType()),
)

PRODUCT_EXTRACT = _schema(
    ("product_id", LongType()), ("product_name", StringType()), ("category", StringType()),
    ("list_price", MONEY),
)

RESELLER_EXTRACT = _schema(
    ("store_id", LongType()), ("store_name", StringType()), ("territory", StringType()),
)

SALESPERSON_EXTRACT = _schema(
    ("salesperson_id", LongType()), ("FirstName", StringType()), ("LastName", StringType()),
)

# Text header extract as received from heterogeneous senders: every column is text.
HEADER_TEXT_COLUMNS = [f.name for f in STAGING_HEADERS.fields]
HEADER_TEXT = _schema(*[(name, StringType()) for name in HEADER_TEXT_COLUMNS])

CONTROL_LOADS = _schema(
    ("process_name", StringType()), ("last_run", TimestampType()), ("rows_extracted", LongType()),
    ("rows_loaded", LongType()), ("last_status", StringType()), ("last_message", StringType()),
    ("run_id", LongType()),
)

DIM_DATE = _schema(
    ("date_key", IntegerType()), ("date_actual", DateType()), ("year", ShortType()),
    ("quarter", ShortType()), ("month", ShortType()), ("day", ShortType()), ("weekday", ShortType()),
)

DIM_CUSTOMER = _schema(
    ("customer_sk", LongType()), ("customer_pk", LongType()), ("customer_name", StringType()),
    ("email", StringType()), ("city", StringType()), ("state", StringType()), ("country", StringType()),
    ("start_date", TimestampType()), ("end_date", TimestampType()), ("is_current", BooleanType()),
)

DIM_PRODUCT = _schema(
    ("product_sk", LongType()), ("product_pk", LongType()), ("product_name", StringType()),
    ("product_category", StringType()), ("product_subcategory", StringType()), ("list_price", MONEY),
)

DIM_RESELLER = _schema(
    ("reseller_sk", LongType()), ("reseller_pk", LongType()), ("reseller_name", StringType()),
    ("country", StringType()),
)

DIM_SALESPERSON = _schema(("salesperson_pk", LongType()), ("salesperson_name", StringType()))


def _fact(party_sk: str) -> StructType:
    return _schema(
        ("sale_sk", LongType()), ("sale_pk", LongType()), ("order_detail_id", LongType()),
        ("date_key", IntegerType()), (party_sk, LongType()), ("product_sk", LongType()),
        ("quantity", IntegerType()), ("unit_price", MONEY), ("subtotal", MONEY), ("tax", MONEY),
        ("freight", MONEY), ("total", MONEY), ("load_ts", TimestampType()),
    )


FACT_INTERNET_SALES = _fact("customer_sk")
FACT_RESELLER_SALES = _fact("reseller_sk")

MART_TABLES = {
    "dim_date": DIM_DATE,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_reseller": DIM_RESELLER,
    "dim_salesperson": DIM_SALESPERSON,
    "fact_internet_sales": FACT_INTERNET_SALES,
    "fact_reseller_sales": FACT_RESELLER_SALES,
    "control_loads": CONTROL_LOADS,
}
