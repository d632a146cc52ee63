"""Typing a whole table from four column lists: ints, booleans, timestamps, decimals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martforge.functions import normalize as N

# The column lists of the order-header extract.
HEADER_TEXT_TYPES = {
    "int_cols": ["order_id", "customer_id", "store_id", "sales_person_id", "billtoaddressid", "shiptoaddressid"],
    "bool_cols": ["online_order"],
    "date_cols": ["order_date", "created_at"],
    "float_cols": ["subtotal", "taxamt", "freight", "totaldue"],
}


def normalize_table(df: DataFrame, int_cols: Sequence[str] = (), bool_cols: Sequence[str] = (),
                    date_cols: Sequence[str] = (), float_cols: Sequence[str] = (),
                    int_default: int | None = 0) -> DataFrame:
    """Apply the normalisers column by column in one projection.

    Listed columns that the table lacks are skipped; unlisted columns pass
    through unchanged; the row count never changes. Ints use ``int_default``
    for missing and junk values (0, as the staging load expects; ``None``
    keeps them null).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    changes = {}
    for c in int_cols:
        if c in types:
            changes[c] = N.normalize_int(c, default=int_default)
    for c in bool_cols:
        if c in types:
            changes[c] = N.normalize_bool(c, types[c])
    for c in date_cols:
        if c in types:
            changes[c] = N.normalize_timestamp(c, types[c])
    for c in float_cols:
        if c in types:
            changes[c] = N.normalize_decimal(c, types[c])
    return df.withColumns(changes) if changes else df
