"""Surrogate keys, first-row-per-key and the strictly-earlier running maximum, against brute force."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from hypothesis import given, settings, strategies as st

from martforge.operators.dedupe import first_by_key
from martforge.operators.keys import assign_surrogate_keys
from martforge.operators.sequence import flag_late_arrivals, max_before


def test_keys_follow_natural_order_after_start(spark):
    ids = random.Random(7).sample(range(1, 10_000), 500)
    df = spark.createDataFrame([(i, f"n{i}") for i in ids], "id long, name string").repartition(7)
    rows = assign_surrogate_keys(df, ["id"], "sk", start_after=41).collect()
    by_id = {r["id"]: r["sk"] for r in rows}
    assert [by_id[i] for i in sorted(ids)] == list(range(42, 42 + len(ids)))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 5)), unique=True, max_size=60),
       st.integers(1, 9), st.integers(0, 1000))
def test_keys_do_not_depend_on_layout(spark, pairs, parts, start):
    df = spark.createDataFrame(pairs, "a int, b int").repartition(parts)
    got = {(r["a"], r["b"]): r["sk"] for r in
           assign_surrogate_keys(df, ["a", "b"], "sk", start_after=start, partitions=parts).collect()}
    expected = {p: start + i + 1 for i, p in enumerate(sorted(pairs))}
    assert got == expected


def test_keys_continue_after_current_table(spark):
    current = spark.createDataFrame([(5, 3), (9, 8)], "id long, sk long")
    new = spark.createDataFrame([(2,), (7,)], "id long")
    got = sorted(tuple(r) for r in assign_surrogate_keys(new, ["id"], "sk", start_after=current).collect())
    assert got == [(2, 9), (7, 10)]
    empty_current = spark.createDataFrame([], "id long, sk long")
    assert sorted(r["sk"] for r in assign_surrogate_keys(new, ["id"], "sk", start_after=empty_current).collect()) == [1, 2]


def test_keys_of_empty_input(spark):
    assert assign_surrogate_keys(spark.createDataFrame([], "id long"), ["id"], "sk").count() == 0


def test_first_by_key_nulls_last_whole_row(spark):
    rows = [
        (1, None, "x", "a"), (1, "b", None, "b"), (1, "b", "y", "c"),   # key 1: 'b' beats null; then null y last
        (2, "same", "q", "z"), (2, "same", "q", "a"),                   # full tie on order columns: rest decides
        (3, None, None, "only"),
    ]
    df = spark.createDataFrame(rows, "k int, name string, city string, other string")
    got = {r["k"]: tuple(r) for r in first_by_key(df, "k", ["name", "city"]).collect()}
    assert got[1] == (1, "b", "y", "c")
    assert got[2] == (2, "same", "q", "a")
    assert got[3] == (3, None, None, "only")


def test_first_by_key_with_a_hot_key(spark):
    rows = [(0, f"v{i:05d}") for i in range(20_000)] + [(k, "x") for k in range(1, 50)]
    df = spark.createDataFrame(rows, "k int, v string").repartition(8)
    got = {r["k"]: r["v"] for r in first_by_key(df, "k", ["v"]).collect()}
    assert got[0] == "v00000" and len(got) == 50


def test_first_by_key_compares_code_points(spark):
    df = spark.createDataFrame([(1, "é"), (1, "z"), (1, "Z")], "k int, v string")
    assert first_by_key(df, "k", ["v"]).first()["v"] == "Z"


def test_max_before_matches_brute_force(spark):
    rnd = random.Random(3)
    base = datetime(2024, 1, 1)
    rows = [(i, base + timedelta(minutes=rnd.randint(0, 50)), rnd.randint(0, 1000)) for i in range(400)]
    rows.append((999, None, 5))
    df = spark.createDataFrame(rows, "id int, t timestamp_ntz, v int").repartition(5)
    got = {r["id"]: r["m"] for r in max_before(df, "t", "v", "m", partitions=6).collect()}
    for i, t, _ in rows:
        earlier = [v for _, t2, v in rows if t is not None and t2 is not None and t2 < t]
        assert got[i] == (max(earlier) if earlier else None), i


def test_late_flags(spark):
    rows = [(1, datetime(2024, 1, 10), datetime(2024, 1, 10)),
            (2, datetime(2024, 1, 5), datetime(2024, 1, 11)),   # dated before an earlier arrival: late
            (3, datetime(2024, 1, 12), datetime(2024, 1, 12)),
            (4, datetime(2024, 1, 20), datetime(2024, 1, 12)),  # same arrival time as 3: not late
            (5, datetime(2024, 1, 12), datetime(2024, 1, 13))]  # before 4's date: late
    df = spark.createDataFrame(rows, "id int, order_date timestamp_ntz, modified_date timestamp_ntz")
    got = {r["id"]: r["late"] for r in flag_late_arrivals(df).collect()}
    assert got == {1: False, 2: True, 3: False, 4: False, 5: True}


def test_late_flags_do_not_depend_on_the_process_zone(spark, monkeypatch):
    import time

    from martforge.operators.sequence import flag_late_arrivals

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        rows = [(i, f"2024-01-01 {i:02d}:00:00", f"2024-01-01 {i:02d}:00:00") for i in range(20)] + [(99, "2024-01-02", "2024-01-01 05:30:00")]
        df = spark.createDataFrame(rows, "id long, modified string, ordered string") \
            .selectExpr("id", "cast(modified as timestamp_ntz) as modified_date", "cast(ordered as timestamp_ntz) as order_date")
        assert [r["id"] for r in flag_late_arrivals(df).filter("late").collect()] == [99]
    finally:
        monkeypatch.undo()
        time.tzset()
