"""Streaming jobs: restart without loss or repeats, and results equal to the batch jobs."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from exports import hit, rows_of
from tidemark.operators.reconcile import daily_unique_counts
from tidemark.operators.merge import silver_transactions
from tidemark.sources.layers import read_table
from tidemark.sources.tables import BRONZE_HITS, HIT_FEED, SILVER_TRANSACTIONS, TRANSACTIONS
from tidemark.streaming.clickstream import (
    dedup_hits_into_bronze,
    distinct_counts,
    latest_counts,
    streaming_daily_visitors,
    streaming_hourly_hits,
)
from tidemark.streaming.sources import table_stream
from tidemark.streaming.transactions import stream_silver

D = dt.date.fromisoformat


def _hit(hid, visitor, day):
    epoch = int(dt.datetime.combine(D(day), dt.time()).replace(tzinfo=dt.timezone.utc).timestamp()) + 5
    return (hid, 0, 1, visitor, 1, epoch, epoch, epoch, epoch, "home", None, None, "USD", "ios", "ip", D(day))


def _land(spark, folder, rows, schema):
    """Add one Parquet file of ``rows`` to ``folder``, as an export job would."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_dedup_stream_restarts_without_loss_or_repeats(spark, scratch):
    src, bronze_path, ck = f"{scratch}/src", f"{scratch}/bronze", f"{scratch}/ck"
    first = [_hit(1, 1, "2023-01-01"), _hit(1, 1, "2023-01-01"), _hit(2, None, "2023-01-02")]
    later = [_hit(2, None, "2023-01-02"), _hit(3, 2, "2022-05-05")]  # a resent hit and a very late one
    _land(spark, src, first, HIT_FEED)
    dedup_hits_into_bronze([table_stream(spark, src, "hit_feed", pattern="*.parquet")], bronze_path, ck)
    # Restart with the same checkpoint after more data arrived.
    _land(spark, src, later, HIT_FEED)
    dedup_hits_into_bronze([table_stream(spark, src, "hit_feed", pattern="*.parquet")], bronze_path, ck)
    ids = sorted(r.hitid_high for r in read_table(spark, bronze_path, BRONZE_HITS).collect())
    assert ids == [1, 2, 3]


def test_distinct_count_stream_equals_batch_after_restart(spark, scratch):
    src, sink, ck = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ck"
    rows = [_hit(i, i % 3 if i % 4 else None, f"2023-01-0{1 + i % 3}") for i in range(30)]
    _land(spark, src, rows[:15], HIT_FEED)

    def stream():
        return table_stream(spark, src, "hit_feed", pattern="*.parquet", files_per_batch=1)

    keys = {"visitors": ("visid_high", "visid_low"), "hits": ("hitid_high", "hitid_low")}
    distinct_counts(stream(), F.col("utc_date"), keys, sink, ck)
    _land(spark, src, rows[10:], HIT_FEED)
    distinct_counts(stream(), F.col("utc_date"), keys, sink, ck)
    got = latest_counts(spark, sink, "utc_date", {"visitors": "unique_visitors", "hits": "unique_hits"})
    want = daily_unique_counts(spark.createDataFrame(rows, HIT_FEED))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_silver_stream_matches_batch_silver(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/silver", f"{scratch}/ck"
    loaded = dt.datetime(2024, 1, 1)
    rows = [(i, "e", "purchase", ["p"], 1, 1.0, "2023-01-01 10:00:00+02:00", D("2023-01-01"), loaded) for i in range(4)]
    _land(spark, src, rows[:2], TRANSACTIONS)
    stream_silver([table_stream(spark, src, "shop_transactions", pattern="*.parquet")], out, ck)
    _land(spark, src, rows[2:] + rows[:1], TRANSACTIONS)
    stream_silver([table_stream(spark, src, "shop_transactions", pattern="*.parquet")], out, ck)
    got = read_table(spark, out, SILVER_TRANSACTIONS).drop("last_modified")
    want = silver_transactions(spark.createDataFrame(rows + rows[:1], TRANSACTIONS), F.current_date()).drop(
        "last_modified")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_daily_visitors_of_exports_that_are_folders_of_files(spark, scratch):
    exports = {
        "hit_feed.parquet": [hit(i, "2023-01-01", visitor=i % 3) for i in range(9)],
        "hit_feed-2023-01-02.parquet": [hit(8, "2023-01-01", visitor=2), hit(9, "2023-01-02", visitor=None)],
        "hit_feed_increment.parquet": [hit(10, "2023-01-03")],
    }
    for name, rows in exports.items():
        spark.createDataFrame(rows, HIT_FEED).repartition(2).write.parquet(f"{scratch}/{name}")
    found = streaming_daily_visitors(spark, scratch, f"{scratch}/run")
    assert rows_of(found.select("utc_date", "unique_visitors", "unique_hits")) == [
        (D("2023-01-01"), 3, 9), (D("2023-01-02"), 0, 1)]


def test_hourly_hits_of_folders_keep_their_state_on_disk(spark, scratch):
    rows = [hit(i, "2023-01-01", visitor=i % 4 or None, at=1800 * (i % 5)) for i in range(20)]
    spark.createDataFrame(rows + rows[:5], HIT_FEED).repartition(3).write.parquet(f"{scratch}/hit_feed.parquet")
    before = spark.conf.getAll
    found = streaming_hourly_hits(spark, scratch, f"{scratch}/run")
    start = int(dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    assert rows_of(found.select(F.unix_seconds("window_start"), "hits", "visitors")) == [
        (start, 8, 3), (start + 3600, 8, 3), (start + 7200, 4, 3)]
    state = Path(scratch, "run/checkpoints/hourly/state")
    assert list(state.rglob("*.zip")) and not list(state.rglob("*.delta"))
    assert spark.conf.getAll == before
