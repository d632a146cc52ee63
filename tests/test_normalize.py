"""Column normalisers on hand-written values, odd ones included."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martforge.functions import normalize as N


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def results(df, expr):
    return dict((r[0], r[1]) for r in df.select("v", expr.alias("r")).collect())


def test_normalize_int(spark):
    values = ["12.0", "12.7", "-12.7", "1e3", " 7 ", None, "", "\\N", "abc", "inf", "NaN", "ID-5",
              "9007199254740993", "99999999999999999999", "\t42 "]
    got = results(one_column(spark, values), N.normalize_int("v"))
    assert got["12.0"] == 12 and got["12.7"] == 12 and got["-12.7"] == -12 and got["1e3"] == 1000
    assert got[" 7 "] == 7 and got["\t42 "] == 42
    for junk in [None, "", "\\N", "abc", "inf", "NaN", "ID-5", "99999999999999999999"]:
        assert got[junk] == 0, junk
    assert got["9007199254740993"] == 9007199254740993


def test_normalize_int_without_default_keeps_null(spark):
    got = results(one_column(spark, ["abc", "5"]), N.normalize_int("v", default=None))
    assert got == {"abc": None, "5": 5}


def test_normalize_bool_text(spark):
    values = [" Yes ", "T", "TRUE", "y", "1", "n", "0", "False", "NO", "f", "2", "0.5", "1.0", "on", "", None, "\\N"]
    got = results(one_column(spark, values), N.normalize_bool("v"))
    assert [k for k, v in got.items() if v is True] == [" Yes ", "T", "TRUE", "y", "1"]
    assert [k for k, v in got.items() if v is False] == ["n", "0", "False", "NO", "f"]
    assert all(got[k] is None for k in ["2", "0.5", "1.0", "on", "", None, "\\N"])


def test_normalize_bool_numbers(spark):
    df = one_column(spark, [2.0, 0.5, 0.0, -1.0, float("nan"), float("inf")], "double")
    got = [r[0] for r in df.select(N.normalize_bool("v", df.schema["v"].dataType)).collect()]
    assert got == [True, False, False, True, None, None]


def test_normalize_timestamp(spark):
    values = {
        "2011-05-31T10:11:12.987": datetime(2011, 5, 31, 10, 11, 12),
        "2011-05-31 10:00:00+02:00": datetime(2011, 5, 31, 10, 0, 0),
        "2022-06-16 17:05:01Z": datetime(2022, 6, 16, 17, 5, 1),
        "20110531": datetime(2011, 5, 31),
        "05/31/2011": datetime(2011, 5, 31),
        "45000": datetime(2023, 3, 15),
        "45000.5": datetime(2023, 3, 15, 12),
        " 2011-05-31 ": datetime(2011, 5, 31),
        "junk": None, "1306836000": None, "99999999": None, "2023-13-45": None, "20231345": None,
        "": None, "\\N": None,
    }
    got = results(one_column(spark, list(values) + [None]), N.normalize_timestamp("v"))
    for text, expected in values.items():
        assert got[text] == expected, text
    assert got[None] is None


def test_excel_serials(spark):
    df = one_column(spark, ["25569", "45000.5", "-1.25", "99999999", "100000", "-100000.5"])
    got = results(df, N.excel_serial_to_timestamp("v"))
    assert got["25569"] == datetime(1970, 1, 1)
    assert got["45000.5"] == datetime(2023, 3, 15, 12)
    assert got["-1.25"] == datetime(1899, 12, 28, 18)
    assert got["99999999"] is None and got["-100000.5"] is None
    assert got["100000"] is not None


def test_normalize_decimal(spark):
    values = ["112.565", "1.00005", "-1.00005", " 12.50 ", "-0.0", "abc", "1,5", "NaN", "inf", "1e15", "1e3", None, ""]
    got = results(one_column(spark, values), N.normalize_decimal("v"))
    assert got["112.565"] == Decimal("112.5650") and got["1.00005"] == Decimal("1.0001")
    assert got["-1.00005"] == Decimal("-1.0001") and got[" 12.50 "] == Decimal("12.5000")
    assert got["-0.0"] == Decimal("0") and got["1e3"] == Decimal("1000")
    assert all(got[k] is None for k in ["abc", "1,5", "NaN", "inf", "1e15", None, ""])


def test_null_marker_round_trip(spark):
    df = one_column(spark, [None, "\\N", "", " \\N ", "x"])
    rows = df.select("v", N.null_from_marker("v").alias("value"),
                     N.null_to_marker(N.null_from_marker("v")).alias("marker")).collect()
    got = {r["v"]: (r["value"], r["marker"]) for r in rows}
    assert got[None] == (None, "\\N") and got["\\N"] == (None, "\\N")
    assert got[""] == ("", "") and got[" \\N "] == (" \\N ", " \\N ") and got["x"] == ("x", "x")
    back = df.select(N.null_from_marker(N.null_to_marker(N.null_from_marker("v"))).alias("a"),
                     N.null_from_marker("v").alias("b")).collect()
    assert all(r["a"] == r["b"] for r in back)


def test_nan_to_null(spark):
    got = [r[0] for r in one_column(spark, [float("nan"), 1.5], "double").select(N.nan_to_null("v")).collect()]
    assert got == [None, 1.5]


@pytest.mark.parametrize("first,last,expected", [
    ("Ana", None, "Ana"), (None, None, ""), ("", "", ""), ("\tAna ", " Li ", "Ana   Li"),
    (None, "Li", "Li"), ("Zoë", "de la Cruz", "Zoë de la Cruz"),
])
def test_full_name(spark, first, last, expected):
    df = spark.createDataFrame([(first, last)], "a string, b string")
    assert df.select(N.full_name("a", "b")).first()[0] == expected


def test_blank_forms(spark):
    df = one_column(spark, [None, "", " ", "Lyon"])
    rows = df.select("v", N.blank_as_empty("v").alias("c"), N.blank_to_null("v").alias("s")).collect()
    assert [(r["c"], r["s"]) for r in rows] == [("", None), ("", None), (" ", " "), ("Lyon", "Lyon")]


def test_date_key_and_weekday(spark):
    df = spark.createDataFrame([(datetime(2024, 3, 5, 17),), (datetime(2012, 1, 1),), (None,)], "v timestamp_ntz")
    rows = df.select(N.date_key("v"), N.iso_weekday(F.to_date("v"))).collect()
    assert [tuple(r) for r in rows] == [(20240305, 2), (20120101, 7), (None, None)]


def test_wall_clock_literal_is_zone_free(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        value = spark.range(1).select(N.wall_clock(datetime(2024, 1, 1, 0, 0)).alias("t")).first()["t"]
        assert value == datetime(2024, 1, 1, 0, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_truncate_to_second(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, 10, 0, 5, 987000),), (datetime(2024, 1, 2),)], "v timestamp_ntz")
    assert [r[0] for r in df.select(N.truncate_to_second("v")).collect()] == [
        datetime(2024, 1, 1, 10, 0, 5), datetime(2024, 1, 2)]


def test_exponents_move_the_point_and_truncate(spark):
    values = {"12.99999999999999999999e0": 12, "-12.99999999999999999999e0": -12, "1e3": 1000, "0.00012e5": 12, "129e-1": 12,
              "9007199254740993e0": 9007199254740993, "1e19": 0, "9223372036854775807e0": 9223372036854775807, "0e99999999999": 0,
              "1e99999999999": 0, "1e-99999999999": 0, ".5e1": 5, "0.00000000000000000000000000000000000000001e42": 10}
    df = spark.createDataFrame([(v,) for v in values], "value string")
    from martforge.functions.normalize import normalize_int
    assert {r[0]: r[1] for r in df.select("value", normalize_int("value")).collect()} == values
