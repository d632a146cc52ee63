"""Shared plumbing of the ready-made jobs: sources, a first-load mart, parameters."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martforge.config import DEFAULT_CUTOFF, DEFAULT_RUN_TS, new_work_dir, prepare_session
from martforge.plans.sales_mart import RunReport, run_sales_mart
from martforge.plans.store import MartStore
from martforge.sources.tables import Sources

def sources(spark: SparkSession, source_dir: str) -> Sources:
    prepare_session(spark)
    return Sources.from_dir(spark, source_dir)


def first_load(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF,
               run_ts: datetime = DEFAULT_RUN_TS, with_facts: bool = True) -> tuple[MartStore, RunReport]:
    """A new mart after one full load of ``source_dir``, or one of its dimensions only."""
    mart_dir = new_work_dir(spark, "mart")
    report = run_sales_mart(spark, sources(spark, source_dir), mart_dir, cutoff=cutoff, run_ts=run_ts, with_facts=with_facts)
    return MartStore(spark, mart_dir), report


def first_load_tables(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF,
                      run_ts: datetime = DEFAULT_RUN_TS, with_facts: bool = True) -> dict[str, DataFrame]:
    store, report = first_load(spark, source_dir, cutoff, run_ts, with_facts)
    return store.snapshot(report.run_id)
