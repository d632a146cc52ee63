"""Plan shape: no Python in the hot path, no cartesian products, filters and columns pushed to the scan."""

from __future__ import annotations

import pytest

from martforge.jobs import extracts, reports
from martforge.jobs.common import first_load_tables
from martforge.operators import extracts as X
from martforge.operators.facts import fact_rows
from martforge.sources.tables import Sources


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [extracts.extract_order_headers, extracts.extract_order_items,
                                 extracts.extract_customers, extracts.extract_products, extracts.extract_resellers,
                                 reports.header_line_reconciliation, reports.duplicate_delivery_report,
                                 reports.customer_order_summary])
def test_no_python_and_no_cartesian(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_cutoff_and_columns_reach_the_scan(spark, sf001):
    df = X.extract_order_headers(Sources.from_dir(spark, sf001))
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date," in plan
    items = plan_text(X.extract_order_items(Sources.from_dir(spark, sf001)))
    assert "carrier_tracking_number" not in items and "unit_price_discount" not in items


def test_fact_build_has_no_python(spark, sf001):
    src = Sources.from_dir(spark, sf001)
    mart = first_load_tables(spark, sf001)
    df = fact_rows(X.extract_order_headers(src), X.extract_order_items(src), "internet",
                   mart["dim_product"], mart["dim_customer"])
    plan = plan_text(df)
    assert "Python" not in plan and "CartesianProduct" not in plan


def test_lookup_broadcast_needs_a_measured_small_size(spark, sf001, monkeypatch):
    from martforge.sources import tables
    src = Sources.from_dir(spark, sf001)
    hinted = src.lookup("sales_territories")
    assert "broadcast" in hinted._jdf.queryExecution().logical().toString().lower()
    monkeypatch.setattr(tables, "BROADCAST_LIMIT_BYTES", 0)
    plain = src.lookup("sales_territories")
    assert "broadcast" not in plain._jdf.queryExecution().logical().toString().lower()
    with pytest.raises(ValueError):
        src.lookup("order_details")


def test_a_load_reads_the_order_tables_once(spark, sf001, tmp_path, monkeypatch):
    from martforge.plans.sales_mart import run_sales_mart
    from martforge.plans.store import MartStore

    plans, write = {}, MartStore.write
    monkeypatch.setattr(MartStore, "write", lambda self, df, path: plans.update({path: plan_text(df)}) or write(self, df, path))
    run_sales_mart(spark, Sources.from_dir(spark, sf001), str(tmp_path / "mart"))
    reads = lambda table: sum(plan.count(f"{table}.parquet") for plan in plans.values())
    assert len(plans) > 12 and reads("order_details") == 1
    # The lines are staged beside the headers, so they look up the order ids themselves.
    assert reads("order_headers") == 2
