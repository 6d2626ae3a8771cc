"""Layer writes, idempotent reruns, resumable backfills and promotions on small built tables."""

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.operators.merge import high_water_mark
from tidemark.plans import bronze, ingest, promotions, quality, silver
from tidemark.sources.layers import Lake, read_table, write_days
from tidemark.sources.tables import BRONZE_HITS, HIT_FEED, HIT_FEED_INCREMENT, TRANSACTIONS

D = dt.date.fromisoformat
LOADED = dt.datetime(2024, 1, 1)


def tx(order_id, day, amount=10.0, kind="purchase", stamp=None, loaded=LOADED):
    return (order_id, f"c{order_id % 3}@example.com", kind, ["p1"], 1, amount,
            stamp or f"{day} 08:00:00", D(day), loaded)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_day_writes_keep_other_days_and_rerun_changes_nothing(spark, scratch):
    path = f"{scratch}/t"
    first = spark.createDataFrame([tx(1, "2023-01-01"), tx(2, "2023-01-02")], TRANSACTIONS)
    write_days(first, path)
    again = spark.createDataFrame([tx(3, "2023-01-02")], TRANSACTIONS)
    write_days(again, path)
    write_days(again, path)
    stored = read_table(spark, path, TRANSACTIONS)
    assert stored.columns == TRANSACTIONS.fieldNames()
    assert sorted(r.order_id for r in stored.collect()) == [1, 3]


def test_silver_files_sorted_by_order_and_append_appends(spark, scratch):
    lake = Lake(scratch)
    rows = [tx(i, "2023-01-01", stamp="2023-01-01T08:00:00.5Z" if i % 2 else "01/01/2023 08:00") for i in
            (5, 4, 9, 2, 7)]
    out = silver.refresh_silver(lake, spark.createDataFrame(rows, TRANSACTIONS), "2023-07-15")
    got = {r.order_id: r for r in out.collect()}
    assert got[5].timestamp is not None and got[9].timestamp is not None
    assert got[4].timestamp is None and got[2].timestamp is None
    assert {r.last_modified for r in got.values()} == {"2023-07-15"}
    for f in glob.glob(f"{scratch}/silver/transactions/*/*.parquet"):
        ids = pq.read_table(f).column("order_id").to_pylist()
        assert ids == sorted(ids)
    appended = silver.refresh_silver(lake, spark.createDataFrame(rows[:2], TRANSACTIONS), "2023-07-16", mode="append")
    assert appended.count() == 7


def test_transactions_promotion_is_idempotent_and_keeps_old_repeats(spark, scratch):
    lake = Lake(scratch)
    stored = [tx(1, "2023-06-29"), tx(1, "2023-06-29"), tx(2, "2023-06-30"), tx(2, "2023-06-30")]
    export = [tx(2, "2023-06-30"), tx(3, "2023-07-01"), tx(4, "2023-06-28"), tx(5, "2023-07-15")]
    bronze.seed_bronze_transactions(lake, spark.createDataFrame(stored, TRANSACTIONS))
    bronze.promote_transactions(lake, spark.createDataFrame(export, TRANSACTIONS), "2023-07-15")
    once = rows_of(bronze.bronze_transactions(spark, lake))
    bronze.promote_transactions(lake, spark.createDataFrame(export, TRANSACTIONS), "2023-07-15")
    assert rows_of(bronze.bronze_transactions(spark, lake)) == once
    ids = sorted(r[0] for r in once)
    # Day 06-29 keeps its repeat, 06-30 collapses, 06-28 (before the mark) and 07-15 (as_of) are not promoted.
    assert ids == [1, 1, 2, 3]


def _hit(hid, day, t="100", increment=False):
    epoch = int(dt.datetime.combine(D(day), dt.time()).replace(tzinfo=dt.timezone.utc).timestamp()) + 60
    base = [hid, 1, 7, 8, 1]
    rest = [None, epoch, epoch, "home", "https://x/p/a", None]
    if increment:
        return tuple(base + [t] + rest + ["linux", "10.0.0.1", "firefox", D(day)])
    return tuple(base + [epoch] + rest + ["USD", "linux", "10.0.0.1", D(day)])


def test_clickstream_promotion_aligns_drift_and_drops_known_ids(spark, scratch):
    lake = Lake(scratch)
    feed = spark.createDataFrame([_hit(1, "2023-06-30"), _hit(1, "2023-06-30"), _hit(2, "2023-06-29")], HIT_FEED)
    bronze.seed_bronze_hits(lake, feed)
    export = spark.createDataFrame(
        [_hit(1, "2023-06-30", increment=True), _hit(3, "2023-07-01", t="", increment=True),
         _hit(4, "2023-06-01", increment=True), _hit(3, "2023-07-01", t="", increment=True)],
        HIT_FEED_INCREMENT,
    )
    bronze.promote_hits(lake, export, None, "2023-07-15")
    out = {r.hitid_high: r for r in bronze.bronze_hits(spark, lake).collect()}
    assert sorted(out) == [1, 2, 3]
    assert out[1].currency == "USD" and out[1].browser is None
    assert out[3].currency is None and out[3].browser == "firefox" and out[3].hit_time_gmt is None
    assert bronze.bronze_hits(spark, lake).columns == BRONZE_HITS.fieldNames()


def test_backfill_resumes_at_next_batch_and_equals_full_load(spark, scratch):
    days = ["2019-12-30", "2020-06-01", "2021-01-01", "2021-12-31", "2022-03-03"]
    source = spark.createDataFrame([tx(i, d) for i, d in enumerate(days)] + [tx(9, "2021-01-01")], TRANSACTIONS)
    resumed, full = Lake(f"{scratch}/a"), Lake(f"{scratch}/b")
    ingest.backfill(resumed, "transactions", source, "2019-07-01", "2020-12-31")
    log = ingest.backfill(resumed, "transactions", source, "2019-07-01", "2022-12-31")
    ingest.backfill(full, "transactions", source, "2019-07-01", "2022-12-31")
    assert sorted(map(tuple, log.collect())) == [(2019, 1, 1), (2020, 1, 2), (2021, 3, 5), (2022, 1, 6)]
    a = read_table(spark, resumed.bronze("transactions"), TRANSACTIONS)
    b = read_table(spark, full.bronze("transactions"), TRANSACTIONS)
    assert rows_of(a) == rows_of(b)


def test_stage_landing_uses_the_mark_and_reruns_cleanly(spark, scratch):
    lake = Lake(scratch)
    stored = spark.createDataFrame([tx(1, "2023-06-30")], TRANSACTIONS)
    export = spark.createDataFrame([tx(2, "2023-06-29"), tx(3, "2023-06-30"), tx(4, "2024-01-02")], TRANSACTIONS)
    assert high_water_mark(stored) == D("2023-06-30")
    for _ in range(2):
        ingest.land_increment(lake, "transactions", stored, export, "2024-01-03")
    staged = read_table(spark, lake.stage("transactions"), TRANSACTIONS)
    assert sorted(r.order_id for r in staged.collect()) == [3, 4]
    empty = read_table(spark, Lake(f"{scratch}/x").stage("transactions"), TRANSACTIONS)
    assert empty.count() == 0 and empty.where(F.lit(True)).columns == TRANSACTIONS.fieldNames()


def test_batches_cover_range_once_and_inverted_range_is_empty(spark):
    from tidemark.operators.batches import yearly_batch_list, yearly_batches

    batches = yearly_batch_list("2019-07-01", "2021-02-03")
    assert batches == [(2019, D("2019-07-01"), D("2019-12-31")), (2020, D("2020-01-01"), D("2020-12-31")),
                       (2021, D("2021-01-01"), D("2021-02-03"))]
    assert yearly_batch_list("2021-01-02", "2021-01-01") == []
    assert yearly_batches(spark, "2021-01-02", "2021-01-01").count() == 0
    labels = [(r.first_label, r.last_label) for r in yearly_batches(spark, "2019-07-01", "2019-07-02").collect()]
    assert labels == [("07-01-2019", "07-02-2019")]


def test_mark_of_empty_table_is_none(spark):
    assert high_water_mark(spark.createDataFrame([], TRANSACTIONS)) is None


def test_upsert_restatements_replace_late_rows_add_and_repeats_collapse(spark, scratch):
    lake = Lake(scratch)
    early, late = dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1)
    stored = [tx(1, "2023-01-01", 5.0, loaded=early), tx(1, "2023-01-01", 5.0, loaded=early),
              tx(2, "2023-01-02", 7.0, kind=None, loaded=early), tx(3, "2023-01-03", 1.0, loaded=early)]
    export = [tx(1, "2023-01-01", 6.0, loaded=late), tx(2, "2023-01-02", 8.0, kind=None, loaded=early),
              tx(4, "2022-12-01", 2.0, loaded=late)]
    bronze.seed_transaction_store(lake, spark.createDataFrame(stored, TRANSACTIONS))
    for _ in range(2):
        bronze.upsert_transactions(lake, spark.createDataFrame(export, TRANSACTIONS))
    got = {(r.order_id, r.transaction_type): r.total_purchase_usd
           for r in bronze.bronze_transactions(spark, lake).collect()}
    assert got == {(1, "purchase"): 6.0, (2, None): 8.0, (3, "purchase"): 1.0, (4, "purchase"): 2.0}


def test_quarantine_writes_both_outputs_and_rerun_replaces(spark, scratch):
    lake = Lake(scratch)
    rows = [tx(1, "2023-01-01"), tx(2, "2023-01-01", amount=-1.0), tx(3, "2023-01-02", stamp="invalid")]
    for _ in range(2):
        out = bronze.quarantine_transactions(lake, spark.createDataFrame(rows, TRANSACTIONS))
    assert sorted((r.order_id, r.reason) for r in out.collect()) == [
        (1, None), (2, "bad_amount"), (3, "bad_timestamp")]


def test_restated_order_leaves_its_old_day_empty(spark, scratch):
    lake = Lake(scratch)
    late = dt.datetime(2024, 2, 1)
    bronze.seed_transaction_store(lake, spark.createDataFrame([tx(1, "2023-01-01"), tx(2, "2023-01-02")], TRANSACTIONS))
    moved = spark.createDataFrame([tx(1, "2023-01-03", 6.0, loaded=late)], TRANSACTIONS)
    for _ in range(2):
        bronze.upsert_transactions(lake, moved)
        stored = bronze.bronze_transactions(spark, lake).collect()
        assert sorted((r.order_id, str(r.utc_date)) for r in stored) == [(1, "2023-01-03"), (2, "2023-01-02")]


@pytest.mark.parametrize("committed", [["2023-07-03"], []])
def test_promotion_stopped_while_writing_is_made_good_by_a_rerun(spark, scratch, monkeypatch, committed):
    stored = spark.createDataFrame([tx(1, "2023-06-30"), tx(2, "2023-06-30")], TRANSACTIONS)
    days = ["2023-07-01", "2023-07-02", "2023-07-03"]
    export = spark.createDataFrame([tx(3 + i, d) for i, d in enumerate(days)], TRANSACTIONS)
    stopped, whole = Lake(f"{scratch}/a"), Lake(f"{scratch}/b")
    for lake in (stopped, whole):
        bronze.seed_bronze_transactions(lake, stored)
    expected = bronze.promote_transactions(whole, export)

    def stop(df, path, **options):
        write_days(df.where(F.col("utc_date").isin(committed)), path, **options)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(promotions, "write_days", stop)
        with pytest.raises(InterruptedError):
            bronze.promote_transactions(stopped, export)
    for _ in range(2):
        assert sorted(bronze.promote_transactions(stopped, export)) == sorted(expected)
        assert rows_of(bronze.bronze_transactions(spark, stopped)) == rows_of(bronze.bronze_transactions(spark, whole))


def test_columns_that_no_code_names_are_reported_and_reach_bronze(spark, scratch):
    feed = spark.createDataFrame([_hit(1, "2023-06-30")], HIT_FEED)
    export = spark.createDataFrame([_hit(3, "2023-07-01", increment=True)], HIT_FEED_INCREMENT)
    export = export.withColumn("referrer", F.lit("search")).drop("ip").withColumn("visit_num", F.col("visit_num").cast("string"))
    feed.write.parquet(f"{scratch}/hit_feed.parquet")
    export.write.parquet(f"{scratch}/hit_feed_increment.parquet")
    changes = {r.column_name: r.change for r in quality.schema_drift(spark, scratch).collect()}
    assert changes == {"referrer": "added", "browser": "added", "ip": "removed", "currency": "removed",
                       "visit_num": "retyped", "hit_time_gmt": "retyped"}
    lake = Lake(f"{scratch}/lake")
    bronze.seed_bronze_hits(lake, feed)
    bronze.promote_hits(lake, export)
    found = {r.column_name: r.change for r in spark.read.parquet(lake.findings("hit_feed/schema_drift")).collect()}
    assert found == changes
    held = {r.hitid_high: r for r in bronze.bronze_hits(spark, lake).collect()}
    assert held[1].referrer is None and held[3].referrer == "search" and held[3].ip is None and held[3].visit_num == 1
