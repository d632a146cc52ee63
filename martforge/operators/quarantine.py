"""Validate the text header extract: typable rows to staging, bad rows to quarantine.

A value is missing when, trimmed, it is null, '' or the null marker; a
present value is bad when its column's normaliser cannot read it. Rows with
a bad value are kept aside with the names of their bad columns instead of
failing the load or silently turning the value into 0 or null. Clean rows
are typed with missing values left null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions import normalize as N
from martforge.operators.typing import HEADER_TEXT_TYPES
from martforge.schemas import HEADER_TEXT_COLUMNS


@dataclass
class SplitResult:
    clean: DataFrame
    quarantined: DataFrame


def _parsed(column: str) -> Column:
    if column in HEADER_TEXT_TYPES["int_cols"]:
        return N.parse_long(column)
    if column in HEADER_TEXT_TYPES["bool_cols"]:
        return N.normalize_bool_text(column)
    if column in HEADER_TEXT_TYPES["date_cols"]:
        return N.normalize_timestamp(column)
    return N.normalize_decimal(column)


def bad_value(column: str) -> Column:
    """True when the column holds a present value its rule cannot read."""
    return ~N.is_missing(column) & _parsed(column).isNull()


def bad_columns(columns=HEADER_TEXT_COLUMNS) -> Column:
    """Names of the bad columns, in table order, joined by ','; null when none."""
    names = [F.when(bad_value(c), F.lit(c)) for c in columns]
    joined = F.concat_ws(",", *names)
    return F.when(joined != "", joined)


def split_header_text(df: DataFrame) -> SplitResult:
    """Split the text header extract into typed clean rows and quarantined rows."""
    flagged = df.select(*HEADER_TEXT_COLUMNS, bad_columns().alias("bad_columns"))
    quarantined = flagged.filter(F.col("bad_columns").isNotNull())
    clean = flagged.filter(F.col("bad_columns").isNull()).select(
        *[F.when(N.is_missing(c), None).otherwise(_parsed(c)).alias(c) for c in HEADER_TEXT_COLUMNS])
    return SplitResult(clean=clean, quarantined=quarantined)
