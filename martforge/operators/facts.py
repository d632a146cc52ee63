"""Sales facts: key lookups, fact rows per channel, and append without duplicates.

A fact row is one order line joined to its header. Header amounts
(subtotal, tax, freight, total) repeat on every line of the order; reports
that sum them must count each order once.

Routing is two independent predicates: the internet fact takes lines of
orders whose online flag is true (false and null are excluded), the reseller
fact takes lines of orders whose customer account has a store. A line may
reach both facts or neither.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.normalize import date_key
from martforge.operators.keys import assign_surrogate_keys
from martforge.operators.skew import lookup_join

FACT_KEY = ["sale_pk", "order_detail_id"]


def channel_predicate(channel: str):
    """Which staged headers feed a channel's fact."""
    if channel == "internet":
        return F.col("online_order").eqNullSafe(True)
    if channel == "reseller":
        return F.col("store_id").isNotNull()
    raise ValueError(f"unknown channel {channel!r}")


# channel: (natural key on the header, party surrogate column)
CHANNELS = {"internet": ("customer_id", "customer_sk"), "reseller": ("store_id", "reseller_sk")}


def lookup_surrogate_key(df: DataFrame, dim: DataFrame, natural: str, dim_natural: str, dim_surrogate: str,
                         out: str | None = None, current_only: bool = False,
                         frequent: bool = False) -> DataFrame:
    """Add the dimension's surrogate key for ``natural``; a miss keeps the row with a null key.

    For a Type 2 dimension pass ``current_only`` so that only the current
    version can match and a row never gains two keys. The dimension side is
    small next to the facts; Spark broadcasts it when its measured size allows
    and otherwise shuffles, splitting a hot key's partition (adaptive skew join).
    That fails where a side comes out of an aggregation on the key; with
    ``frequent`` the keys are counted first and frequent ones never gathered.
    """
    if current_only:
        dim = dim.filter(F.col("is_current"))
    right = dim.select(F.col(dim_natural).alias("_lookup_key"), F.col(dim_surrogate).alias(out or dim_surrogate))
    if frequent:
        return lookup_join(df.withColumn("_lookup_key", F.col(natural)), right, "_lookup_key").drop("_lookup_key")
    return df.join(right, df[natural] == right["_lookup_key"], "left").drop("_lookup_key")


def fact_rows(headers: DataFrame, lines: DataFrame, channel: str, dim_product: DataFrame,
              dim_party: DataFrame, null_store_key: int | None = None, line_join=None) -> DataFrame:
    """Fact rows of one channel from staged headers and lines (no sale_sk or load_ts yet).

    Lines without a header and headers without lines give no row; lookups
    that miss keep the row with a null key. With ``null_store_key``, orders
    without a store count as orders of that store, so every line reaches the
    reseller fact (all storeless lines share one reseller key). ``line_join``
    replaces the plain equi-join of lines and headers on ``order_id`` (for
    example with an added time-range condition); it takes (lines, headers) and
    returns their join with a single ``order_id`` column.
    """
    natural, party_sk = CHANNELS[channel]
    if null_store_key is not None:
        headers = headers.withColumn("store_id", F.coalesce("store_id", F.lit(null_store_key).cast("long")))
    routed = headers.filter(channel_predicate(channel))
    joined = lines.join(routed, "order_id", "inner") if line_join is None else line_join(lines, routed)
    joined = lookup_surrogate_key(joined, dim_product, "product_id", "product_pk", "product_sk")
    if channel == "internet":
        joined = lookup_surrogate_key(joined, dim_party, natural, "customer_pk", "customer_sk", current_only=True)
    else:
        joined = lookup_surrogate_key(joined, dim_party, natural, "reseller_pk", "reseller_sk")
    return joined.select(
        F.col("order_id").alias("sale_pk"), "order_detail_id",
        date_key("order_date").alias("date_key"), party_sk, "product_sk",
        F.col("order_qty").alias("quantity"), "unit_price", "subtotal",
        F.col("taxamt").alias("tax"), "freight", F.col("totaldue").alias("total"),
    )


def loaded_keys_of(existing: DataFrame, candidates: DataFrame, batch_orders: DataFrame | None = None) -> DataFrame:
    """The loaded (sale_pk, order_detail_id) pairs of the orders in ``candidates``.

    The fact table only grows; a batch touches few of its orders. Reducing the
    loaded keys to the batch's orders first lets Spark broadcast the batch's
    order ids or push a runtime bloom filter into the fact scan, so the whole
    key set is not shuffled on every run. ``batch_orders`` (a ``sale_pk``
    column covering the candidates' orders, such as the routed headers' ids)
    saves recomputing the candidates for this.
    """
    if batch_orders is None:
        batch_orders = candidates.select("sale_pk")
    batch_orders = batch_orders.select("sale_pk").distinct()
    return existing.select(*FACT_KEY).join(batch_orders, "sale_pk", "left_semi")


def new_fact_rows(existing: DataFrame, candidates: DataFrame, run_ts: datetime, columns: list[str],
                  batch_orders: DataFrame | None = None, start_after: int | None = None,
                  at_most: int | None = None) -> DataFrame:
    """Candidates whose (sale_pk, order_detail_id) is not loaded yet, numbered after the current maximum.

    ``start_after`` is that maximum where the caller knows it, ``at_most`` a bound of the candidates' number.
    """
    fresh = candidates.join(loaded_keys_of(existing, candidates, batch_orders), FACT_KEY, "left_anti")
    return numbered_facts(fresh, run_ts, columns, existing if start_after is None else start_after, at_most)


def numbered_facts(rows: DataFrame, run_ts: datetime, columns: list[str], start_after: int | DataFrame,
                   at_most: int | None = None) -> DataFrame:
    """Fact rows to append, with their ``sale_sk`` and load time."""
    numbered = assign_surrogate_keys(rows, FACT_KEY, "sale_sk", start_after=start_after, at_most=at_most)
    return numbered.withColumn("load_ts", F.lit(run_ts).cast("timestamp")).select(*columns)


def with_natural_keys(rows: DataFrame, channel: str, dim_product: DataFrame, dim_party: DataFrame) -> DataFrame:
    """Fact rows with ``buyer_pk`` and ``product_pk``, the natural keys behind their surrogate keys."""
    party_sk = CHANNELS[channel][1]
    buyers = dim_party.select(party_sk, F.col(party_sk.replace("_sk", "_pk")).alias("buyer_pk"))
    return rows.join(buyers, party_sk, "left").join(dim_product.select("product_sk", "product_pk"), "product_sk", "left")


def replaced_facts(loaded: DataFrame, candidates: DataFrame, channel: str, dim_product: DataFrame,
                   dim_party: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What changes when ``candidates`` replace the ``loaded`` rows of the same orders: (retracted, added).

    Rows that agree in everything but their load stay as they are. A customer's
    newer version is no difference, so buyers are compared by natural key.
    """
    values = [c for c in candidates.columns if c not in (CHANNELS[channel][1], "product_sk")] + ["buyer_pk", "product_pk"]
    old, new = (with_natural_keys(rows, channel, dim_product, dim_party) for rows in (loaded, candidates))

    def without(rows: DataFrame, others: DataFrame) -> DataFrame:
        others = others.select(*[F.col(c).alias(f"_{c}") for c in values])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in values]
        return rows.join(others, same, "left_anti")

    return without(old, new).select("sale_sk"), without(new, old).select(*candidates.columns)
