"""The whole sales-mart load, made from the library's operators.

One run: read the bookmark, stage the order headers and lines, derive the
customer, product, reseller and salesperson extracts from what they name (so
each large source table is scanned once), load the Type 1 dimensions, the Type 2
customer dimension and the date dimension, append both facts, check integrity,
and write the control row last.

Reruns are safe: facts skip lines already loaded under
(sale_pk, order_detail_id), unchanged dimension rows stay as they are, and
a failed run leaves readers on the previous run while an ERROR row records
what went wrong. The bookmark is the largest order date loaded so far; it
only advances on success.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martforge import schemas
from martforge.config import DEFAULT_CUTOFF, PROCESS_NAME, prepare_session
from martforge.operators import extracts as X
from martforge.operators.checks import check_appended_facts, check_foreign_keys, check_keys
from martforge.operators.dimensions import (
    customer_incoming, populate_dim_date, product_updates, reseller_updates, salesperson_updates,
    scd2_merge, upsert_type1,
)
from martforge.operators.facts import channel_predicate, fact_rows, new_fact_rows, numbered_facts, replaced_facts
from martforge.plans.concurrent import run_concurrently
from martforge.plans.store import FACT_TABLES, ControlState, MartStore
from martforge.sources.tables import Sources

EXTRACT_SCHEMAS = {
    "headers": schemas.STAGING_HEADERS,
    "items": schemas.STAGING_LINES,
    "customers": schemas.CUSTOMER_EXTRACT,
    "products": schemas.PRODUCT_EXTRACT,
    "resellers": schemas.RESELLER_EXTRACT,
    "salespersons": schemas.SALESPERSON_EXTRACT,
}


class IntegrityError(RuntimeError):
    """The loaded mart breaks a key or foreign-key rule."""


@dataclass
class RunReport:
    """What one run did: its control row and per-table counts."""

    run_id: int
    cutoff: datetime
    run_ts: datetime | None = None
    extracted: dict = field(default_factory=dict)
    appended: dict = field(default_factory=dict)
    dimension_rows: dict = field(default_factory=dict)
    bookmark: datetime | None = None
    control: DataFrame | None = None
    state_after: ControlState | None = None


def order_extracts(sources: Sources, cutoff: datetime) -> dict[str, DataFrame]:
    """The extracts that read the order tables."""
    return {"headers": X.extract_order_headers(sources, cutoff), "items": X.extract_order_items(sources, cutoff)}


def member_extract(sources: Sources, name: str, cutoff: datetime, staged: DataFrame) -> DataFrame:
    """The extract of the customers, resellers, salespersons or products that staged headers or lines name."""
    key, extract = {
        "customers": ("customer_id", X.extract_customers), "resellers": ("customer_id", X.extract_resellers),
        "salespersons": ("sales_person_id", X.extract_salespersons), "products": ("product_id", X.extract_products),
    }[name]
    return extract(sources, cutoff, staged.select(key).distinct())


def run_sales_mart(spark: SparkSession, sources: Sources, mart_dir: str, cutoff: datetime | None = None,
                   run_ts: datetime | None = None, process_name: str = PROCESS_NAME,
                   null_store_key: int | None = None,
                   known_state: ControlState | None = None, replaced_orders: DataFrame | None = None,
                   last_delivery: datetime | None = None, with_facts: bool = True) -> RunReport:
    """Run one load of the mart at ``mart_dir``.

    ``cutoff`` overrides the bookmark; without one the run continues from the
    process's bookmark (inclusive), or from the far-past default on a first
    run. ``run_ts`` (default: now) stamps dimension versions and fact rows. ``null_store_key``
    (off by default) files orders without a store under one reseller of that
    key instead of leaving them out of the reseller fact. ``known_state`` is
    the process's control state when the caller already holds it (the
    previous run's ``state_after`` in a backfill), saving a read of the
    control log. ``replaced_orders`` (``sale_pk``) names orders whose loaded
    lines are replaced by what the source holds now, instead of skipping lines
    that are loaded. ``last_delivery`` is kept in the control row for loads
    that follow deliveries. Without ``with_facts`` only the dimensions are
    loaded, for marts whose facts come from a stream.
    """
    prepare_session(spark)
    run_ts = run_ts or datetime.now(timezone.utc)
    store = MartStore(spark, mart_dir)
    state = known_state if known_state is not None else store.committed(process_name)
    run_id = state.run_id + 1
    if cutoff is None:
        cutoff = state.last_run or DEFAULT_CUTOFF
    report = RunReport(run_id=run_id, cutoff=cutoff, run_ts=run_ts)
    try:
        # 1-2. Stage headers and lines, then each extract of the members they name, and build the
        #      dimension that reads it. Both chains run side by side, and so do their extracts.
        extracts = order_extracts(sources, cutoff)
        headers_stats = Observation()
        extracts["headers"] = extracts["headers"].observe(
            headers_stats, F.max("order_date").alias("max_order_date"))
        prev = run_id - 1

        def staged_extract(name: str) -> DataFrame:
            return store.read_staging(name, EXTRACT_SCHEMAS[name], run_id)

        builders = {
            "dim_product": ("products", lambda n: upsert_type1(
                store.read("dim_product", prev), product_updates(staged_extract("products")),
                "product_pk", "product_sk", n)),
            "dim_reseller": ("resellers", lambda n: upsert_type1(
                store.read("dim_reseller", prev), reseller_updates(staged_extract("resellers"), null_store_key),
                "reseller_pk", "reseller_sk", n)),
            "dim_salesperson": ("salespersons", lambda n: upsert_type1(
                store.read("dim_salesperson", prev), salesperson_updates(staged_extract("salespersons")),
                "salesperson_pk")),
            "dim_customer": ("customers", lambda n: scd2_merge(
                store.read("dim_customer", prev), customer_incoming(staged_extract("customers")), run_ts, at_most=n).table),
            "dim_date": ("headers", lambda n: populate_dim_date(store.read("dim_date", prev),
                                                                staged_extract("headers"))),
        }

        def build(table: str) -> None:
            source, builder = builders[table]
            report.dimension_rows[table] = store.write_table(builder(report.extracted[source]), table, run_id)

        def stage(name: str, extract: DataFrame) -> None:
            report.extracted[name] = store.write(extract, store.staging_path(name, run_id))

        def stage_members(name: str, table: str, source: str) -> None:
            stage(name, member_extract(sources, name, cutoff, staged_extract(source)))
            build(table)

        def from_headers() -> None:
            stage("headers", extracts["headers"])
            run_concurrently({
                "dim_date": lambda: build("dim_date"),
                "customers": lambda: stage_members("customers", "dim_customer", "headers"),
                "resellers": lambda: stage_members("resellers", "dim_reseller", "headers"),
                "salespersons": lambda: stage_members("salespersons", "dim_salesperson", "headers"),
            })

        def from_items() -> None:
            stage("items", extracts["items"])
            stage_members("products", "dim_product", "items")

        run_concurrently({"headers": from_headers, "items": from_items})
        loaded_max = headers_stats.get.get("max_order_date")
        staged = {name: staged_extract(name) for name in EXTRACT_SCHEMAS}
        current = {table: store.read(table, run_id) for table in builders}

        # 3. Facts: append the lines not loaded yet (both facts at once). The dimensions' own key
        #    checks need nothing from the facts, so they run alongside.
        largest = {table: store.largest_key(table, state) for table in FACT_TABLES}

        def append(table: str, channel: str, party: str) -> int:
            if not with_facts:
                return store.write_table(store.empty(table), table, run_id)
            candidates = fact_rows(staged["headers"], staged["items"], channel, current["dim_product"],
                                   current[party], null_store_key)
            existing, columns = store.read_facts(table, prev), schemas.MART_TABLES[table].fieldNames()
            retracted = None
            if replaced_orders is not None:
                loaded = existing.join(replaced_orders, "sale_pk", "left_semi")
                retracted, added = replaced_facts(loaded, candidates, channel, current["dim_product"], current[party])
            store.retract(retracted, table, run_id)
            if replaced_orders is not None:
                return store.write_table(numbered_facts(added, run_ts, columns, largest[table], report.extracted["items"]), table, run_id)
            routed = staged["headers"]
            if not (channel == "reseller" and null_store_key is not None):
                routed = routed.filter(channel_predicate(channel))
            orders = routed.select(F.col("order_id").alias("sale_pk"))
            fresh = new_fact_rows(existing, candidates, run_ts, columns, orders,
                                  start_after=largest[table], at_most=report.extracted["items"])
            return store.write_table(fresh, table, run_id)

        dimensions = dict(current)
        dimensions["control_loads"] = store.control_table()
        steps = {
            "fact_internet_sales": lambda: append("fact_internet_sales", "internet", "dim_customer"),
            "fact_reseller_sales": lambda: append("fact_reseller_sales", "reseller", "dim_reseller"),
        }
        def violations(check: str, found: DataFrame) -> int:
            return store.write(found, store.violations_path(check, run_id))

        steps["dimension_keys"] = lambda: violations("dimension_keys", check_keys(dimensions))
        done = run_concurrently(steps)
        report.appended = {t: done[t] for t in FACT_TABLES}

        # 4. Integrity of the facts through the rows this run appended (earlier rows were checked by
        #    earlier runs, facts only grow and dimension keys are never removed).
        appended = {t: store.read_facts_of_run(t, run_id) for t in FACT_TABLES}
        scoped = dict(dimensions, **appended)
        problems = {"dimension_keys": done["dimension_keys"]} | run_concurrently({
            "fact_keys": lambda: violations("fact_keys", check_appended_facts(largest, appended, dimensions)),
            "foreign_keys": lambda: violations("foreign_keys", check_foreign_keys(scoped)),
        })
        if any(problems.values()):
            listed = ", ".join(f"{n} in {store.violations_path(check, run_id)}" for check, n in problems.items() if n)
            raise IntegrityError(f"integrity check failed: {listed}")

        # 5. Bookmark and control row, last.
        bookmark = max([d for d in (state.last_run, loaded_max) if d is not None], default=None)
        report.bookmark = bookmark
        rows_loaded = sum(report.appended.values())
        largest = {table: n + report.appended[table] for table, n in largest.items()}
        report.control = store.record(process_name, bookmark, sum(report.extracted.values()), rows_loaded,
                                      "OK", f"Loaded {rows_loaded} rows", run_id, entry=state.entry + 1,
                                      largest_keys=largest, last_delivery=last_delivery or state.last_delivery)
        report.state_after = ControlState(run_id, bookmark, state.entry + 1, largest, last_delivery or state.last_delivery)
        return report
    except Exception as error:
        store.record(process_name, state.last_run, 0, 0, "ERROR", str(error), state.run_id,
                     last_delivery=state.last_delivery)
        raise


def step_rows(store: MartStore, report: RunReport, null_store_key: int | None = None) -> dict[str, int]:
    """Rows that each step of a finished run handled.

    Extracts count what they staged, upserts their input with one row for each
    key, the customer dimension its closed and opened versions, facts the rows
    added. The counts come from the run's own tables, not from another pass
    over the source.
    """
    def staged(name: str) -> DataFrame:
        return store.read_staging(name, EXTRACT_SCHEMAS[name], report.run_id)

    at = F.lit(report.run_ts).cast("timestamp")
    versions = store.read("dim_customer", report.run_id) \
        .agg(F.count_if(F.col("start_date") == at) + F.count_if(F.col("end_date") == at)).first()[0]
    return {
        "extract_order_headers": report.extracted["headers"], "extract_order_items": report.extracted["items"],
        **{f"extract_{name}": report.extracted[name] for name in ("customers", "products", "resellers", "salespersons")},
        "upsert_dim_product": product_updates(staged("products")).count(),
        "upsert_dim_reseller": reseller_updates(staged("resellers"), null_store_key).count(),
        "upsert_dim_salesperson": salesperson_updates(staged("salespersons")).count(),
        "scd2_customers": int(versions), **{table: report.appended[table] for table in FACT_TABLES},
    }
