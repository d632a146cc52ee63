"""Approximate reports stay within their stated error; brute force on the source tables."""

from __future__ import annotations

import duckdb

from martforge.jobs import reports


def test_distinct_customers_within_five_percent(spark, sf01):
    got = {r["month"]: r["customers"] for r in reports.approx_distinct_customers_per_month(spark, sf01).collect()}
    exact = dict(duckdb.sql(f"""
        SELECT year(order_date) * 100 + month(order_date), count(DISTINCT customer_id)
        FROM '{sf01}/order_headers.parquet' WHERE order_date IS NOT NULL GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, month


def test_quantiles_within_rank_error(spark, sf01):
    got = {(r["channel"], r["q"]): r["value"] for r in reports.approx_order_total_quantiles(spark, sf01).collect()}
    rows = duckdb.sql(f"""
        SELECT CASE WHEN online_order_flag THEN 'online' WHEN NOT online_order_flag THEN 'offline' ELSE 'unknown' END,
               CAST(total_due AS DOUBLE)
        FROM (SELECT DISTINCT ON (sales_order_id) * FROM '{sf01}/order_headers.parquet' WHERE order_date IS NOT NULL)
    """).fetchall()
    by_channel = {}
    for channel, value in rows:
        by_channel.setdefault(channel, []).append(value)
    for (channel, q), value in got.items():
        values = sorted(by_channel[channel])
        n = len(values)
        below = sum(v < value for v in values)
        at_or_below = sum(v <= value for v in values)
        assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n, (channel, q)
    assert len(got) == 3 * len(by_channel)


def test_copies_that_differ_by_a_microsecond_are_not_identical(spark):
    from martforge.operators.reports import duplicate_delivery_report

    rows = [(1, None, "2024-01-01 00:00:00.000001"), (1, None, "2024-01-01 00:00:00.000002"), (2, None, "2024-01-01"),
            (2, None, "2024-01-01"), (3, "once", "2024-01-01")]
    make = lambda key: spark.createDataFrame(rows, f"{key} long, note string, at string").selectExpr(key, "note", "cast(at as timestamp_ntz) as at")
    found = duplicate_delivery_report(make("sales_order_id"), make("sales_order_detail_id")).collect()
    assert sorted((r["table_name"], r["key_value"], r["copies"], r["identical"]) for r in found) == [
        ("order_details", 1, 2, False), ("order_details", 2, 2, True),
        ("order_headers", 1, 2, False), ("order_headers", 2, 2, True)]
