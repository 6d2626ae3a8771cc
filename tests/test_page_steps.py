"""Page steps within visits, against a plain count in Python."""

import random
from collections import Counter

from pyspark.sql import functions as F

from exports import hit, rows_of
from tidemark.operators import traffic
from tidemark.sources.tables import HIT_FEED


def expected_steps(hits):
    visits = {}
    for row in set(hits):
        visits.setdefault((row[2], row[8]), []).append((row[5], row[0], row[1], row[9] and row[9].strip(" ").lower()))
    return Counter((a[3], b[3]) for v in visits.values() for a, b in zip(sorted(v, key=lambda h: h[:3]), sorted(v, key=lambda h: h[:3])[1:]))


def test_steps_of_a_visit_that_spans_many_stretches(spark):
    rng = random.Random(5)
    pages = ["home", " Home", "CART ", None, "search"]
    # One visitor's single visit holds most hits, some of them at the same second.
    hits = [hit(i, "2023-01-01", page=rng.choice(pages), at=rng.randrange(40_000)) for i in range(3000)]
    hits += [hit(5000 + i, "2023-01-01", visitor=i % 90, page=rng.choice(pages), at=rng.randrange(90), start=i % 2) for i in range(400)]
    hits += hits[:200]
    df = spark.createDataFrame(hits, HIT_FEED)
    expected = expected_steps(hits)
    for stretch in (50, 3600, 10**9):
        steps = traffic.page_steps(df, stretch)
        assert Counter((r.from_page, r.to_page) for r in steps.collect()) == expected
    found = traffic.page_transitions(df)
    assert {(r.from_page, r.to_page): r.transitions for r in found.collect()} == expected
    assert abs(sum(r.share for r in found.where("from_page = 'home'").collect()) - 1) < 1e-9
    assert rows_of(traffic.page_transitions(df.limit(0))) == []


def test_more_rows_are_spread_over_more_tasks(spark):
    rows = spark.range(900).selectExpr("id % 300 AS visit", "id")
    spread = traffic.spread(rows, 900, "visit", rows_per_task=30)
    assert spread.rdd.getNumPartitions() == 30
    assert spread.groupBy("visit", F.spark_partition_id()).count().count() == 300
    assert traffic.spread(rows, 900, "visit", rows_per_task=300).rdd.getNumPartitions() <= 4


def test_transitions_of_hits_spread_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(traffic.spread, "__kwdefaults__", {"rows_per_task": 40})
    hits = [hit(i, "2023-01-01", visitor=i % 7, page="ab "[i % 3], at=i * 97 % 30_000) for i in range(600)]
    df = spark.createDataFrame(hits + hits[:50], HIT_FEED)
    found = traffic.page_transitions(df)
    assert {(r.from_page, r.to_page): r.transitions for r in found.collect()} == expected_steps(hits)


def expected_reach(hits):
    """Steps that each visit reaches in order, found by walking its hits."""
    visits = {}
    for row in hits:
        if row[9] and row[9].strip(" ").lower() in traffic.FUNNEL_STEPS:
            step = traffic.FUNNEL_STEPS.index(row[9].strip(" ").lower()) + 1
            visits.setdefault((row[2], row[8]), set()).add((row[5], step))
    reached = Counter()
    for steps in visits.values():
        done = 0
        for _, step in sorted(steps):
            done += step == done + 1
        reached.update(range(1, done + 1))
    return reached


def test_funnel_of_a_visit_that_spans_many_stretches(spark):
    rng = random.Random(6)
    pages = [*traffic.FUNNEL_STEPS, "Cart ", "home", None]
    hits = [hit(i, "2023-01-01", page=rng.choice(pages), at=rng.randrange(80_000)) for i in range(300)]
    hits += [hit(1000 + i, "2023-01-01", visitor=100 + i % 150, page=rng.choice(pages), at=rng.randrange(20)) for i in range(900)]
    df = spark.createDataFrame(hits, HIT_FEED)
    for stretch in (5, 3600, 10**9):
        assert {r.step: r.visits for r in traffic.page_funnel(df, stretch).collect()} == expected_reach(hits)
