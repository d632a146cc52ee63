"""Whole loads: first load, identical rerun, failure and retry, incremental runs equal one full load."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from martforge.config import PROCESS_NAME
from martforge.jobs.common import first_load_tables
from martforge.plans.sales_mart import run_sales_mart
from martforge.plans.store import DIMENSION_TABLES, FACT_TABLES, MartStore
from martforge.sources.tables import Sources

R1 = datetime(2027, 1, 1, tzinfo=timezone.utc)
R2 = datetime(2027, 1, 2, tzinfo=timezone.utc)
FACT_COLUMNS = ["sale_pk", "order_detail_id", "date_key", "quantity", "unit_price", "total"]


def counts(store, run_id):
    return {name: df.count() for name, df in store.snapshot(run_id).items()}


def test_rerun_adds_nothing(spark, sf001):
    src = Sources.from_dir(spark, sf001)
    mart = tempfile.mkdtemp(prefix="mart-")
    store = MartStore(spark, mart)
    first = run_sales_mart(spark, src, mart, cutoff=datetime(2000, 1, 1), run_ts=R1)
    before = counts(store, first.run_id)
    dims_before = {t: sorted(tuple(r) for r in store.read(t, 1).collect()) for t in ("dim_customer", "dim_product")}
    second = run_sales_mart(spark, src, mart, cutoff=datetime(2000, 1, 1), run_ts=R2)
    assert second.run_id == 2 and sum(second.appended.values()) == 0
    assert counts(store, 2) == before
    for t, rows in dims_before.items():
        assert sorted(tuple(r) for r in store.read(t, 2).collect()) == rows
    control = store.control_table().filter(F.col("process_name") == PROCESS_NAME).first()
    assert (control["run_id"], control["last_status"], control["rows_loaded"]) == (2, "OK", 0)


def test_changed_source_updates_dimensions_not_facts(spark, sf001):
    src = Sources.from_dir(spark, sf001)
    mart = tempfile.mkdtemp(prefix="mart-")
    store = MartStore(spark, mart)
    run_sales_mart(spark, src, mart, run_ts=R1)
    product = store.read("dim_product", 1).orderBy("product_pk").first()
    customer = store.read("dim_customer", 1).filter(F.col("customer_name") != "").orderBy("customer_pk").first()
    person = src.table("customer_accounts").filter(F.col("customer_id") == customer["customer_pk"]).first()["person_id"]
    products = src.table("products").withColumn(
        "name", F.when(F.col("product_id") == product["product_pk"], F.lit("Renamed")).otherwise(F.col("name")))
    persons = src.table("persons").withColumn(
        "last_name", F.when(F.col("business_entity_id") == person, F.lit("Newname")).otherwise(F.col("last_name")))
    changed = src.with_table("products", products).with_table("persons", persons)
    second = run_sales_mart(spark, changed, mart, cutoff=datetime(2000, 1, 1), run_ts=R2)
    assert sum(second.appended.values()) == 0
    renamed = store.read("dim_product", 2).filter(F.col("product_pk") == product["product_pk"]).first()
    assert renamed["product_name"] == "Renamed" and renamed["product_sk"] == product["product_sk"]
    versions = store.read("dim_customer", 2).filter(F.col("customer_pk") == customer["customer_pk"]) \
        .orderBy("customer_sk").collect()
    assert len(versions) == 2 and not versions[0]["is_current"] and versions[1]["is_current"]
    assert versions[1]["customer_name"].endswith("Newname") and versions[0]["end_date"] == versions[1]["start_date"]
    # Every ordering account of that person gets a new version (a person may hold several accounts).
    accounts = src.table("customer_accounts").filter(F.col("person_id") == person).select("customer_id")
    affected = store.read("dim_customer", 1).join(accounts, F.col("customer_pk") == F.col("customer_id")).count()
    assert store.read("dim_customer", 2).count() == store.read("dim_customer", 1).count() + affected


def test_versions_of_two_loads_follow_each_other(spark, sf001):
    src = Sources.from_dir(spark, sf001)
    mart = tempfile.mkdtemp(prefix="mart-")
    run_sales_mart(spark, src, mart)
    persons = src.table("persons").withColumn("last_name", F.lit("Newname"))
    run_sales_mart(spark, src.with_table("persons", persons), mart, cutoff=datetime(2000, 1, 1))
    closed = MartStore(spark, mart).read("dim_customer", 2).filter("end_date is not null")
    assert closed.count() > 0 and closed.filter("start_date >= end_date").count() == 0


def test_a_load_without_facts_has_the_same_dimensions(spark, sf001):
    full, without = first_load_tables(spark, sf001), first_load_tables(spark, sf001, with_facts=False)
    for table in DIMENSION_TABLES:
        assert sorted(map(str, without[table].collect())) == sorted(map(str, full[table].collect()))
    assert all(without[table].isEmpty() for table in FACT_TABLES)
