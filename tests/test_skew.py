"""Lookups with one key on half of the rows, and tasks that would hold too much of a table."""

from __future__ import annotations

from statistics import median

from pyspark.sql import functions as F

from martforge.operators.extracts import extract_customers
from martforge.operators.skew import hot_keys, lookup_join, splittable
from martforge.sources import tables


def test_a_key_on_half_of_the_rows_is_not_gathered(spark):
    key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 10 == 1, None).otherwise(F.col("id") % 5000)
    df = spark.range(0, 80_000, numPartitions=8).withColumn("k", key)
    lookup = spark.range(0, 4000).select(F.col("id").alias("k"), (F.col("id") * 3).alias("value"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert hot_keys(df, "k") == [7]
        largest = {}
        for name, joined in (("plain", df.join(lookup, "k", "left")), ("split", lookup_join(df, lookup, "k"))):
            sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
            largest[name] = max(sizes) / median(sizes)
        assert largest["plain"] > 5 and largest["split"] <= 2
        same = lambda joined: joined.agg(F.count(F.lit(1)), F.sum(F.hash("id", "k", "value").cast("long"))).first()
        assert same(lookup_join(df, lookup, "k")) == same(df.join(lookup, "k", "left"))
        assert lookup_join(df.limit(0), lookup, "k").count() == 0
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_a_join_with_an_aggregate_splits_a_frequent_key(spark):
    df = spark.range(0, 400_000, numPartitions=8).select(F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 5000).alias("k"), "id")
    totals = spark.range(0, 20_000).groupBy((F.col("id") % 5000).alias("k")).agg(F.sum("id").alias("total"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.enabled": "true", "spark.sql.shuffle.partitions": "16",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plans, rows = {}, {}
        for name, side in (("plain", totals), ("split", splittable(totals, "k"))):
            joined = df.join(side, "k")
            rows[name] = sorted(joined.agg(F.count(F.lit(1)), F.sum("total")).collect())
            joined.collect()
            plans[name] = joined._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plans["split"] and "skew=true" not in plans["plain"]
        assert rows["plain"] == rows["split"]
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_no_task_holds_all_persons_or_the_rows_of_all_its_customers(spark, sf001, monkeypatch):
    sources = tables.Sources.from_dir(spark, sf001)
    small = sorted(extract_customers(sources).collect(), key=str)
    # Files of any size count as large.
    monkeypatch.setattr(tables, "SPREAD_FROM_BYTES", 0)
    found = extract_customers(sources)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Persons and addresses are joined on person_id and person_key; whole rows are dealt by all their columns.
    assert "BroadcastHashJoin [person_" not in plan and plan.count("SortMergeJoin [person_") == 2
    assert "REPARTITION_BY_COL" in plan
    assert sorted(found.collect(), key=str) == small and len(small) > 100
