"""CSV interchange round trips and all-or-nothing staging."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest

from martforge import schemas
from martforge.sources.interchange import csv_export, csv_scan, staging_load
from martforge.sources.scan import range_predicates, scan_in_ranges


def test_round_trip_keeps_every_odd_value(spark):
    rows = [(1, "comma, inside", "Cat", Decimal("1.5")),
            (2, 'say "hi"', None, None),
            (3, "trailing space ", "", Decimal("3578.2700")),
            (4, "accent é and ü", "Bikes", Decimal("0.0010")),
            (5, "line\nbreak", "x", Decimal("2")),
            (6, "", None, Decimal("-1"))]
    df = spark.createDataFrame(rows, schemas.PRODUCT_EXTRACT)
    out = tempfile.mkdtemp(prefix="csv-")
    assert csv_export(df, f"{out}/p") == 6
    back = csv_scan(spark, f"{out}/p", schemas.PRODUCT_EXTRACT)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_empty_extract_gives_header_only(spark):
    out = tempfile.mkdtemp(prefix="csv-")
    df = spark.createDataFrame([], schemas.PRODUCT_EXTRACT)
    assert csv_export(df, f"{out}/p") == 0
    text = "".join(open(os.path.join(f"{out}/p", f)).read() for f in os.listdir(f"{out}/p") if f.endswith(".csv"))
    assert text.strip() == "product_id,product_name,category,list_price"
    assert csv_scan(spark, f"{out}/p", schemas.PRODUCT_EXTRACT).count() == 0


def test_scan_matches_columns_by_header_name(spark):
    out = tempfile.mkdtemp(prefix="csv-")
    os.makedirs(f"{out}/p")
    with open(f"{out}/p/part.csv", "w", encoding="utf-8") as f:
        f.write('list_price,category,product_name,product_id\n2.5,\\N,"a, b",7\n')
    rows = [tuple(r) for r in csv_scan(spark, f"{out}/p", schemas.PRODUCT_EXTRACT).collect()]
    assert rows == [(7, "a, b", None, Decimal("2.5"))]


def test_staging_fails_whole_load_on_a_bad_value(spark):
    out = tempfile.mkdtemp(prefix="stage-")
    good = spark.createDataFrame([(1, 10, 500, Decimal("1"), 2, Decimal("2"))], schemas.STAGING_LINES)
    csv_export(good, f"{out}/lines")
    staging_load(spark, [(f"{out}/lines", schemas.STAGING_LINES, f"{out}/staged_lines")])
    os.makedirs(f"{out}/bad")
    with open(f"{out}/bad/part.csv", "w") as f:
        f.write("order_id,order_detail_id,product_id,unit_price,order_qty,line_total\n2,20,500,1.0,not-a-number,1\n")
    with pytest.raises(Exception):
        staging_load(spark, [(f"{out}/lines", schemas.STAGING_LINES, f"{out}/staged_lines_2"),
                             (f"{out}/bad", schemas.STAGING_LINES, f"{out}/staged_bad")])
    assert not os.path.exists(f"{out}/staged_lines_2") and not os.path.exists(f"{out}/staged_bad")
    assert spark.read.parquet(f"{out}/staged_lines").count() == 1


def test_range_predicates_cover_every_row_once(spark):
    df = spark.createDataFrame([(i,) for i in range(-5, 105)] + [(None,)], "id long")
    for parts in (1, 3, 7):
        pieces = scan_in_ranges(df, "id", 0, 100, parts)
        assert sum(p.count() for p in pieces) == df.count()
    assert len(range_predicates("id", 0, 100, 4)) == 4
