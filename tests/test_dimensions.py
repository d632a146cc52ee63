"""Type 1 upserts, Type 2 history and the date dimension on hand-written rows."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal


from martforge import schemas
from martforge.operators.checks import check_type2_versions
from martforge.operators.dimensions import (
    classify_changes, customer_rows, populate_dim_date, scd2_merge, upsert_type1,
)

R1 = datetime(2024, 1, 1, tzinfo=timezone.utc)
R2 = datetime(2024, 2, 1, tzinfo=timezone.utc)
R3 = datetime(2024, 3, 1, tzinfo=timezone.utc)


def _money(rows, index):
    return [tuple(Decimal(v) if i == index and v is not None else v for i, v in enumerate(r)) for r in rows]


def product_dim(spark, rows):
    return spark.createDataFrame(_money(rows, 5), schemas.DIM_PRODUCT)


def updates(spark, rows):
    return spark.createDataFrame(_money(rows, 3), "product_pk long, product_name string, product_category string, "
                                                  "list_price decimal(18,4)")


def as_dict(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_type1_inserts_overwrites_and_keeps(spark):
    current = product_dim(spark, [(1, 10, "old", "Bikes", "sub", 1), (2, 20, "keep", "Parts", None, 2)])
    incoming = updates(spark, [(10, "new", None, None), (30, "fresh", "Bikes", 3), (5, "early", "X", 4)])
    got = as_dict(upsert_type1(current, incoming, "product_pk", "product_sk"), "product_pk")
    assert got[10] == {"product_sk": 1, "product_pk": 10, "product_name": "new", "product_category": None,
                       "product_subcategory": "sub", "list_price": None}
    assert got[20]["product_name"] == "keep" and got[20]["product_sk"] == 2
    assert got[5]["product_sk"] == 3 and got[30]["product_sk"] == 4
    assert got[30]["product_subcategory"] is None


def test_type1_rerun_and_empty_input_change_nothing(spark):
    current = product_dim(spark, [(1, 10, "a", "B", None, 1)])
    same = updates(spark, [(10, "a", "B", 1)])
    once = sorted(tuple(r) for r in upsert_type1(current, same, "product_pk", "product_sk").collect())
    assert once == sorted(tuple(r) for r in current.collect())
    empty = updates(spark, [])
    assert sorted(tuple(r) for r in upsert_type1(current, empty, "product_pk", "product_sk").collect()) == once


def test_type1_without_surrogate(spark):
    current = spark.createDataFrame([(1, "Ann Lee")], schemas.DIM_SALESPERSON)
    incoming = spark.createDataFrame([(1, "Ann Li"), (2, "Bo")], schemas.DIM_SALESPERSON)
    got = sorted(tuple(r) for r in upsert_type1(current, incoming, "salesperson_pk").collect())
    assert got == [(1, "Ann Li"), (2, "Bo")]


def incoming(spark, rows):
    return spark.createDataFrame(rows, "customer_pk long, customer_name string, email string, city string, "
                                       "state string, country string")


def empty_customers(spark):
    return spark.createDataFrame([], schemas.DIM_CUSTOMER)


def test_type2_cases(spark):
    first = incoming(spark, [
        (1, "A", None, "CityA", "S", "C"),      # unchanged next time
        (2, "B", None, "CityA", "S", "C"),      # city changes
        (3, "C", None, "CityA", "S", "C"),      # email null then ''
        (4, "D", "d@x", "CityA", "S", "C"),     # email set then ''
        (5, "E", None, "CityA", "S", "C"),      # absent next time
        (6, "", "", "", "", ""),                # blanks stored as null, name kept ''
    ])
    r1 = scd2_merge(empty_customers(spark), first, R1)
    dim1 = r1.table
    assert r1.closed.count() == 0 and r1.inserted.count() == 6
    row6 = [r for r in dim1.collect() if r["customer_pk"] == 6][0]
    assert row6["customer_name"] == "" and row6["email"] is None and row6["city"] is None
    second = incoming(spark, [
        (1, "A", None, "CityA", "S", "C"),
        (2, "B", None, "CityB", "S", "C"),
        (3, "C", "", "CityA", "S", "C"),
        (4, "D", "", "CityA", "S", "C"),
        (7, "G", None, "CityA", "S", "C"),      # new
    ])
    changes = {r["customer_pk"]: r["change"] for r in classify_changes(dim1, second).collect()}
    assert changes == {1: "unchanged", 2: "changed", 3: "unchanged", 4: "changed", 7: "new"}
    r2 = scd2_merge(dim1, second, R2)
    dim2 = r2.table.collect()
    assert r2.closed.count() == 2 and r2.inserted.count() == 3
    versions = {}
    for r in dim2:
        versions.setdefault(r["customer_pk"], []).append(r)
    closed_2 = [r for r in versions[2] if not r["is_current"]][0]
    open_2 = [r for r in versions[2] if r["is_current"]][0]
    assert closed_2["end_date"] == open_2["start_date"] and open_2["city"] == "CityB"
    assert open_2["customer_sk"] > 6
    assert [r for r in versions[4] if r["is_current"]][0]["email"] is None
    assert len(versions[5]) == 1 and versions[5][0]["is_current"]
    assert check_type2_versions(r2.table).count() == 0


def test_type2_revert_gives_third_version(spark):
    a = incoming(spark, [(1, "A", None, "CityA", None, None)])
    b = incoming(spark, [(1, "A", None, "CityB", None, None)])
    dim = scd2_merge(empty_customers(spark), a, R1).table
    dim = scd2_merge(spark.createDataFrame(dim.collect(), schemas.DIM_CUSTOMER), b, R2).table
    dim = scd2_merge(spark.createDataFrame(dim.collect(), schemas.DIM_CUSTOMER), a, R3).table
    rows = sorted(dim.collect(), key=lambda r: r["customer_sk"])
    assert [r["city"] for r in rows] == ["CityA", "CityB", "CityA"]
    assert [r["is_current"] for r in rows] == [False, False, True]
    assert rows[0]["end_date"] == rows[1]["start_date"] and rows[1]["end_date"] == rows[2]["start_date"]
    assert check_type2_versions(dim).count() == 0


def test_two_incoming_rows_keep_the_first(spark):
    extract = spark.createDataFrame([(1, "Ann", "Lee", None, "CityB", None, None),
                                     (1, "Ann", "Lee", None, "CityA", None, None)],
                                    schemas.CUSTOMER_EXTRACT)
    rows = customer_rows(extract).collect()
    assert len(rows) == 1 and rows[0]["city"] == "CityA" and rows[0]["customer_name"] == "Ann Lee"


def test_version_checks_find_problems(spark):
    t = lambda d: datetime(2024, 1, d, tzinfo=timezone.utc)
    rows = [(1, 1, "a", None, None, None, None, t(1), None, True),
            (2, 1, "a", None, None, None, None, t(2), None, True),          # two current, overlap
            (3, 2, "a", None, None, None, None, t(1), t(5), False),        # no current, gap
            (4, 3, "a", None, None, None, None, t(1), t(3), True)]         # flag (and gap)
    got = {(r["customer_pk"], r["problem"]) for r in
           check_type2_versions(spark.createDataFrame(rows, schemas.DIM_CUSTOMER)).collect()}
    assert {(1, "two_current"), (1, "overlap"), (2, "no_current"), (2, "gap"), (3, "flag")} <= got


def test_date_dimension(spark):
    headers = spark.createDataFrame([(datetime(2012, 1, 1, 10),), (datetime(2012, 12, 31, 23, 59),),
                                     (datetime(2012, 1, 1, 11),), (None,)], "order_date timestamp_ntz")
    existing = spark.createDataFrame([(20120101, date(2012, 1, 1), 2012, 1, 1, 1, 7)], schemas.DIM_DATE)
    rows = {r["date_key"]: r for r in populate_dim_date(existing, headers).collect()}
    assert set(rows) == {20120101, 20121231}
    assert rows[20121231]["quarter"] == 4 and rows[20121231]["weekday"] == 1
    assert rows[20120101]["weekday"] == 7
