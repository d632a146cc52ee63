"""Loads that catch up with the source: repeated revisions, deliveries in any cut, reconciliation, late customer changes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from martforge.config import new_work_dir
from martforge.jobs.history import dim_customer_first_load
from martforge.operators.extracts import extract_order_headers, extract_order_items
from martforge.plans.customer_history import CustomerHistory
from martforge.sources.scan import balanced_ranges, predicates_between, scan_balanced
from martforge.sources.tables import Sources, read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_customer_history_is_the_same_for_any_order_of_changes(spark, sf001):
    src, dim = Sources.from_dir(spark, sf001), dim_customer_first_load(spark, sf001).cache()
    changes = read_table(spark, sf001, "customer_changes").cache()
    found = []
    for split in (F.lit(0), F.pmod(F.hash("change_id"), F.lit(3)), -F.year("modified_date")):
        history = CustomerHistory(spark, new_work_dir(spark, "history"))
        history.start(dim)
        for part in sorted(r[0] for r in changes.select(split).distinct().collect()):
            history.load(src, changes.filter(split == part))
        found.append(rows(history.versions()))
    assert found[0] == found[1] == found[2] and len(found[0]) > dim.count()


@pytest.mark.parametrize("ids", [[], [7], [5] * 500, [1, 2, 3], [9] * 900 + list(range(100)),
                                 [10**12 + i // 3 for i in range(600)] + [-4, -4, 0], [random.Random(1).choice([1, 2, 3, 50, 51]) for _ in range(999)]])
def test_balanced_ranges_cover_every_row_once(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(3)
    found = balanced_ranges(df, "id", 8)
    assert len(found) <= 8 and sum(n for *_, n in found) == len(ids)
    for (first, last, n), (after, *_) in zip(found, [*found[1:], (float("inf"),)]):
        assert first <= last < after and n == sum(first <= i <= last for i in ids)
        assert n <= 2 * len(ids) / 8 or first == last
    read = {r["range_no"]: r["count"] for r in scan_balanced(df, "id", 8).groupBy("range_no").count().collect()}
    assert read == {i: n for i, (*_, n) in enumerate(found, start=1)}
    with_null = df.union(spark.createDataFrame([(None,)], "id long"))
    assert sum(with_null.filter(p).count() for p in predicates_between("id", [last for _, last, _ in found])) == len(ids) + 1
