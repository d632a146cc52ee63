"""Fact routing and lookups, appends without duplicates, integrity checks."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from martforge import schemas
from martforge.operators.facts import fact_rows, new_fact_rows

RUN = datetime(2024, 1, 1, tzinfo=timezone.utc)
D = Decimal


def staged(spark):
    headers = [
        # order, date, online, customer, store
        (1, datetime(2024, 1, 2), True, 100, None),    # online, no store: internet only
        (2, datetime(2024, 1, 3), False, 101, 7),      # offline with store: reseller only
        (3, datetime(2024, 1, 4), None, 102, 7),       # null flag with store: reseller only
        (4, datetime(2024, 1, 5), True, 103, 8),       # online with store: both
        (5, datetime(2024, 1, 6), False, 104, None),   # offline, no store: neither
        (6, None, True, 999, None),                    # unknown customer, null date: row kept, keys null
        (7, datetime(2024, 1, 7), True, 100, None),    # header without lines
    ]
    rows = [(o, d, f, c, s, None, 1, 1, D("90"), D("7.2"), D("2.8"), D("100"), None) for o, d, f, c, s in headers]
    lines = [(1, 11, 500, D("10"), 1, D("10")), (1, 12, 501, D("20"), 2, D("40")), (1, 13, 500, D("5"), 1, D("5")),
             (2, 21, 500, D("1"), 1, D("1")), (3, 31, 777, D("1"), 1, D("1")), (4, 41, 501, D("1"), 1, D("1")),
             (5, 51, 500, D("1"), 1, D("1")), (6, 61, 500, D("1"), 1, D("1")),
             (9, 91, 500, D("1"), 1, D("1"))]  # line without a header
    return (spark.createDataFrame(rows, schemas.STAGING_HEADERS), spark.createDataFrame(lines, schemas.STAGING_LINES))


def dims(spark):
    product = spark.createDataFrame([(1, 500, "P", None, None, D("1")), (2, 501, "Q", None, None, D("2"))],
                                    schemas.DIM_PRODUCT)
    t = datetime(2023, 1, 1, tzinfo=timezone.utc)
    customer = spark.createDataFrame([(1, 100, "old", None, None, None, None, t, RUN, False),
                                      (2, 100, "new", None, None, None, None, RUN, None, True),
                                      (3, 101, "x", None, None, None, None, t, None, True),
                                      (4, 103, "y", None, None, None, None, t, None, True)],
                                     schemas.DIM_CUSTOMER)
    reseller = spark.createDataFrame([(1, 7, "Store 7", "North")], schemas.DIM_RESELLER)
    return product, customer, reseller


def test_channel_routing_and_lookups(spark):
    headers, lines = staged(spark)
    product, customer, reseller = dims(spark)
    internet = {r["order_detail_id"]: r for r in fact_rows(headers, lines, "internet", product, customer).collect()}
    resell = {r["order_detail_id"]: r for r in fact_rows(headers, lines, "reseller", product, reseller).collect()}
    assert set(internet) == {11, 12, 13, 41, 61}
    assert set(resell) == {21, 31, 41}
    assert internet[11]["customer_sk"] == 2  # only the current version matches
    assert internet[61]["customer_sk"] is None and internet[61]["date_key"] is None
    assert resell[31]["product_sk"] is None and resell[31]["reseller_sk"] == 1
    assert {internet[i]["total"] for i in (11, 12, 13)} == {D("100")}  # header amount repeats on each line


def test_append_skips_loaded_lines_and_numbers_after_max(spark):
    headers, lines = staged(spark)
    product, customer, _ = dims(spark)
    columns = schemas.FACT_INTERNET_SALES.fieldNames()
    candidates = fact_rows(headers, lines, "internet", product, customer)
    existing = spark.createDataFrame([], schemas.FACT_INTERNET_SALES)
    first = new_fact_rows(existing, candidates.filter("sale_pk = 1"), RUN, columns)
    first_rows = spark.createDataFrame(first.collect(), schemas.FACT_INTERNET_SALES)
    assert sorted(r["sale_sk"] for r in first_rows.collect()) == [1, 2, 3]
    second = new_fact_rows(first_rows, candidates, RUN, columns).collect()
    assert sorted((r["sale_pk"], r["order_detail_id"], r["sale_sk"]) for r in second) == [(4, 41, 4), (6, 61, 5)]
    both = spark.createDataFrame(first_rows.collect() + second, schemas.FACT_INTERNET_SALES)
    assert new_fact_rows(both, candidates, RUN, columns).count() == 0


def test_storeless_orders_can_share_one_reseller_key(spark):
    headers, lines = staged(spark)
    product, _, _ = dims(spark)
    from martforge.operators.dimensions import reseller_updates
    extract = spark.createDataFrame([(7, "Store 7", "North"), (None, None, "South"), (None, None, "North")],
                                    schemas.RESELLER_EXTRACT)
    assert sorted(r["reseller_pk"] for r in reseller_updates(extract).collect()) == [7]
    with_zero = {r["reseller_pk"]: r for r in reseller_updates(extract, null_store_key=0).collect()}
    assert set(with_zero) == {0, 7} and with_zero[0]["country"] == "North"
    reseller = spark.createDataFrame([(1, 7, "Store 7", "North"), (2, 0, None, "North")], schemas.DIM_RESELLER)
    rows = {r["order_detail_id"]: r for r in
            fact_rows(headers, lines, "reseller", product, reseller, null_store_key=0).collect()}
    assert set(rows) == {11, 12, 13, 21, 31, 41, 51, 61}
    assert rows[51]["reseller_sk"] == 2 and rows[21]["reseller_sk"] == 1


def test_create_tables_is_idempotent(spark):
    import tempfile
    from martforge.plans.store import MartStore
    store = MartStore(spark, tempfile.mkdtemp(prefix="mart-"))
    assert len(store.create_tables()) == 8
    assert store.create_tables() == []
    assert spark.read.parquet(store.path("dim_customer", 0)).schema == schemas.DIM_CUSTOMER
    assert store.committed("anything").run_id == 0


def test_type2_check_reports_the_gap_behind_a_version_without_length(spark):
    from martforge.operators.checks import check_type2_versions

    rows = [(1, "2024-01-01", "2024-01-01", False), (1, "2024-02-01", None, True),
            (2, "2024-01-01", "2024-01-01", False), (2, "2024-01-01", None, True)]
    dim = spark.createDataFrame(rows, "customer_pk long, start_date string, end_date string, is_current boolean") \
        .selectExpr("customer_pk", "timestamp(start_date) as start_date", "timestamp(end_date) as end_date", "is_current")
    assert [tuple(r) for r in check_type2_versions(dim).collect()] == [(1, "gap")]
