"""Identity groups against a plain union of sets, and components of awkward graphs."""

from __future__ import annotations

import random
from collections import defaultdict

from martforge.operators.components import connected_components
from martforge.operators.history import customer_identity_groups


def test_groups_follow_shared_persons_and_addresses(spark):
    rng = random.Random(4)
    persons = [(p, [rng.choice(["", " "]) + rng.choice(["a", "A"]) + f"{rng.randrange(60)}@x.org" + rng.choice(["", " "])
                    for _ in range(rng.randrange(3))]) for p in range(50)] + [(50, None), (51, [None, "", " "]), (52, [None, ""])]
    accounts = [(c, rng.choice([None, 99, 51, 52, *range(50)])) for c in range(100, 190)]
    groups = {c: {c} for c, _ in accounts}
    emails = {p: {e.strip().lower() for e in (values or []) if e and e.strip()} for p, values in persons}
    for a, p in accounts:
        for b, q in accounts:
            if p is not None and q is not None and (p == q or emails.get(p, set()) & emails.get(q, set())) and groups[a] is not groups[b]:
                merged = groups[a] | groups[b]
                for c in merged:
                    groups[c] = merged
    found = customer_identity_groups(spark.createDataFrame(accounts, "customer_id long, person_id long"),
                                     spark.createDataFrame(persons, "business_entity_id long, email_addresses array<string>"))
    assert sorted(tuple(r) for r in found.collect()) == [(c, min(groups[c]), len(groups[c])) for c, _ in accounts]


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (500, 500), (99, 98)]
    found = defaultdict(set)
    for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect():
        found[r["component"]].add(r["id"])
    assert found == {0: set(range(41)), 100: set(range(100, 160)), 500: {500}, 98: {98, 99}}


def test_a_small_graph_takes_few_tasks(spark):
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    context = spark.sparkContext
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        context.setJobGroup("small-graph", "components of a chain")
        edges = spark.createDataFrame([(i, i + 1) for i in range(6)], "a long, b long")
        assert {r["component"] for r in connected_components(edges).collect()} == {0}
        tracker = context.statusTracker()
        jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("small-graph")]
        stages = {stage for job in jobs for stage in job.stageIds}
        tasks = [info.numTasks for stage in stages if (info := tracker.getStageInfo(stage))]
        # Only the first distinct edges and nodes are cut into all 40 partitions.
        assert sum(n >= 40 for n in tasks) < len(tasks) / 4
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
