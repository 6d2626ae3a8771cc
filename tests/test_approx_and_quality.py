"""Approximate measures within their stated error, and quality checks finding planted defects."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from tidemark.operators import approx, quality, reconcile, traffic
from tidemark.sources.tables import HIT_FEED, HIT_FEED_INCREMENT, TRANSACTIONS, read_source


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def hits(spark, request):
    return read_source(spark, data_dir(request.param), "hit_feed")


def test_approx_daily_visitors_within_error(hits):
    exact = {r.utc_date: r.unique_visitors for r in reconcile.daily_unique_counts(hits).collect()}
    est = {r.utc_date: r.est_visitors for r in approx.approx_daily_unique_visitors(hits).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        e = est.get(day, 0.0)
        assert (abs(e - n) <= 0.05 * n) if n >= 1000 else (abs(e - n) <= 50)


def test_approx_quantiles_rank_error(hits):
    visits = traffic.visit_sessions(hits)
    lengths = {}
    for r in visits.select(F.year("start_date").alias("y"), F.month("start_date").alias("m"), "hits").collect():
        lengths.setdefault((r.y, r.m), []).append(r.hits)
    for r in approx.approx_visit_length_quantiles(hits).collect():
        values = lengths[(r.year, r.month)]
        assert r.visits == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(x < v for x in values) / len(values)
            at_or_below = sum(x <= v for x in values) / len(values)
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_approx_top_pages_bounds(hits):
    once = traffic.unique_hits(hits).where(F.col("pagename").isNotNull())
    exact = {}
    for r in once.groupBy(F.year("utc_date").alias("y"), F.month("utc_date").alias("m"), "pagename").count().collect():
        exact.setdefault((r.y, r.m), {})[r.pagename] = r["count"]
    top = {}
    for r in approx.approx_top_pages(hits).collect():
        top.setdefault((r.year, r.month), {})[r.pagename] = r.est_hits
    for month, counts in exact.items():
        total = sum(counts.values())
        got = top[month]
        assert len(got) == min(10, len(counts))
        tenth = sorted(counts.values(), reverse=True)[min(10, len(counts)) - 1]
        for page, n in counts.items():
            if n > 0.1 * total:
                assert page in got
        for page, e in got.items():
            assert abs(e - counts[page]) <= 0.01 * total
            assert counts[page] >= tenth - 0.01 * total


D = dt.date.fromisoformat
LOADED = dt.datetime(2024, 1, 1)


def test_transaction_checks_find_planted_defects(spark):
    # Made-up rows with one planted defect each.
    rows = [
        (1, "a@x", "purchase", ["p"], 1, 5.0, "2023-01-01 10:00:00", D("2023-01-01"), LOADED),
        (1, None, "purchase", ["p"], 1, -2.5, "2023-01-01 10:00:00", D("2023-01-01"), LOADED),
        (2, "b@x", "Purchase", ["p", "q"], 3, float("nan"), "invalid", D("2023-01-02"), LOADED),
        (3, "  ", "return", [], 0, None, None, D("2023-01-03"), LOADED),
    ]
    df = spark.createDataFrame(rows, TRANSACTIONS)
    found = {(r.check, r.subject): r.value for r in quality.transaction_quality_report(df).collect()}
    assert found[("missing_count", "total_purchase_usd")] == "2"
    assert found[("null_count", "total_purchase_usd")] == "1"
    assert found[("null_count", "email")] == "1"
    assert found[("duplicate_key", "1")] == "2"
    assert found[("negative_amount", "1")] == "-2.5"
    reasons = {r.order_id: r.reason for r in df.select("order_id", quality.quarantine_reason().alias("reason"))
               .where(F.col("email") != "a@x").collect()}
    assert reasons == {2: "bad_type", 3: "null_email"}
    mismatched = quality.basket_consistency_check(df).collect()
    assert [(r.order_id, r.reported_quantity, r.basket_units) for r in mismatched] == [(2, 3, 2)]


def test_schema_drift_and_hit_profile(spark):
    day = D("2023-01-01")
    stored = spark.createDataFrame(
        [(1, 1, 1, None, 1, 100, None, 100, 100, "home", None, None, "USD", "ios", "ip", day)] * 2, HIT_FEED
    )
    incoming = spark.createDataFrame(
        [(2, 1, 1, 1, 1, "", 100, 100, 100, "home", None, None, "ios", "ip", "firefox", day)], HIT_FEED_INCREMENT
    )
    drift = {r.column_name: tuple(r)[1:] for r in quality.schema_drift(stored, incoming).collect()}
    assert drift == {
        "currency": ("removed", "string", None, 2, None),
        "hit_time_gmt": ("retyped", "bigint", "string", 2, 1),
        "browser": ("added", None, "string", None, 1),
    }
    profile = {(r.check, r.subject, r.value) for r in quality.clickstream_quality_report(stored).collect()}
    assert ("duplicate_rows", "*", "1") in profile
    assert ("null_count", "visid_low", "2") in profile
    assert ("distinct_value", "campaign", None) in profile
    assert ("min", "hit_time_gmt", "100") in profile
    assert ("type", "visit_num", "int") in profile
