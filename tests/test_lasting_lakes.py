"""Jobs that go on from a lake an earlier run left, finished or not."""

import datetime as dt

import pytest

from exports import DAY, hit, later_hit, rows_of, seconds, transaction, write_exports
from tidemark.plans import bronze, gold, ingest, pipeline, promotions, reach, silver, staged
from tidemark.sources.batches import read_batches
from tidemark.sources.layers import Lake
from tidemark.sources.tables import HIT_FEED, PRODUCT_CATALOG, PRODUCT_NAMES, TRANSACTIONS


def shop(spark, folder):
    return write_exports(
        spark, folder,
        hit_feed=[hit(1, "2023-06-29"), hit(2, "2023-06-30"), hit(2, "2023-06-30")],
        hit_feed_increment=[later_hit(2, "2023-06-30"), later_hit(3, "2023-07-01"), later_hit(4, "2023-07-02")],
        shop_transactions=[transaction(1, "2023-05-02"), transaction(2, "2023-06-30", "b@example.com", ("p1", "p1"))],
        transaction_increment=[transaction(3, "2023-07-01", "c@example.com"), transaction(4, "2023-07-02", "d@example.com")],
        shoppers=[("a@example.com", "A", "NL", "new", DAY("2020-01-01"), DAY(d)) for d in ("2023-07-12", "2023-07-14")],
        product_catalog=[("p1", 5.0, "USD", DAY("2023-01-01")), ("p1", 6.0, "USD", DAY("2023-07-13"))],
        product_names=[("p1", "Cup/saucer [2] {x}")],
        traffic_controls=[(DAY("2023-07-01"), 1, 1)],
    )


def contents(spark, lake):
    return (
        rows_of(bronze.bronze_hits(spark, lake)),
        rows_of(bronze.bronze_transactions(spark, lake)),
        *[rows_of(spark.read.parquet(lake.bronze(d))) for d in ingest.DIMENSIONS],
        rows_of(spark.read.parquet(lake.silver("transactions"))),
        rows_of(spark.read.parquet(lake.findings("hit_feed/quality"))),
    )


STOPS = [(bronze, "write_days", 0), (bronze, "write_days", 2), (promotions, "write_days", 0), (promotions, "write_days", 1),
         (ingest, "write_days", 1), (silver, "write_days", 0), (gold, "write_whole", 0)]


def test_whole_refresh_stopped_anywhere_ends_like_an_uninterrupted_one(spark, scratch, monkeypatch):
    source = shop(spark, f"{scratch}/exports")
    report = {"name": "Cup/saucer [2] {x}", "lo": "2023-01-01", "hi": "2023-12-31"}
    whole = Lake(f"{scratch}/whole")
    expected = rows_of(pipeline.end_to_end_refresh(spark, source, root=whole.root, **report))
    assert [r[2] for r in expected] == [1, 2, 2]
    stopped = Lake(f"{scratch}/stopped")
    # One lake meets every stop in turn, each run getting further than the one before it.
    for module, writer, after in STOPS:
        calls, write = [], getattr(module, writer)

        def stop(*args, **options):
            if len(calls) == after:
                raise InterruptedError
            calls.append(1)
            return write(*args, **options)

        with monkeypatch.context() as patch:
            patch.setattr(module, writer, stop)
            with pytest.raises(InterruptedError):
                pipeline.end_to_end_refresh(spark, source, root=stopped.root, **report)
    for _ in range(2):
        assert rows_of(pipeline.end_to_end_refresh(spark, source, root=stopped.root, **report)) == expected
        assert contents(spark, stopped) == contents(spark, whole)


def test_bronze_refresh_repeats_its_report_in_the_same_lake(spark, scratch):
    source = shop(spark, f"{scratch}/exports")
    first = rows_of(bronze.bronze_refresh(spark, source, root=f"{scratch}/lake"))
    assert first == rows_of(bronze.bronze_refresh(spark, source, root=f"{scratch}/lake"))
    assert {(r[0], str(r[1]), r[2]) for r in first} == {
        ("hit_feed", "2023-06-30", 1), ("hit_feed", "2023-07-01", 1), ("hit_feed", "2023-07-02", 1),
        ("shop_transactions", "2023-06-30", 1), ("shop_transactions", "2023-07-01", 1), ("shop_transactions", "2023-07-02", 1),
        ("shoppers", "2023-07-14", 1), ("product_catalog", "2023-07-13", 1)}


@pytest.mark.parametrize("name", ["a/b", "x[1]*?", "{y,z}", "50%", ".", "plain", "", "é"])
def test_reports_of_any_product_name_are_stored_and_replaced(spark, scratch, name):
    lake = Lake(scratch)
    names = spark.createDataFrame([("p1", name), ("p2", f"{name}2")], PRODUCT_NAMES)
    catalog = spark.createDataFrame([("p1", 5.0, "USD", DAY("2023-01-01"))], PRODUCT_CATALOG)
    for units in (1, 3):
        sold = spark.createDataFrame([transaction(1, "2023-02-01", items=("p1",) * units)], TRANSACTIONS)
        report = gold.refresh_gold_report(lake, sold, names, catalog, name)
        assert rows_of(report) == [(2023, 2, units, 5.0 * units, None)]
    assert gold.refresh_gold_report(lake, sold, names, catalog, f"{name}2").count() == 0
    assert report.count() == 1


def test_history_replaces_one_run_date_only(spark, scratch):
    lake = Lake(scratch)
    names = spark.createDataFrame([("p1", "cup")], PRODUCT_NAMES)
    catalog = spark.createDataFrame([("p1", 5.0, "USD", DAY("2023-03-01")), ("p1", 7.0, "USD", DAY("2023-03-02"))], PRODUCT_CATALOG)
    midnight = dt.datetime(2023, 3, 2, tzinfo=dt.timezone.utc)
    early = transaction(1, "2023-02-01", loaded=midnight - dt.timedelta(seconds=1))
    late = transaction(2, "2023-02-01", "b@example.com", loaded=midnight)
    sold = spark.createDataFrame([early, late], TRANSACTIONS)
    for day in ("2023-03-03", "2023-03-01", "2023-03-02"):
        gold.store_report_of_run(lake, sold, names, catalog, day, "cup")
    stored = {str(r.run_date): (r.total_items_sold, r.total_sale) for r in gold.report_history(spark, lake, "cup").collect()}
    assert stored == {"2023-03-02": (1, 5.0), "2023-03-03": (2, 14.0)}
    gold.store_report_of_run(lake, sold.where("order_id = 2"), names, catalog, "2023-03-03", "cup")
    gold.store_report_of_run(lake, sold.where("false"), names, catalog, "2023-03-02", "cup")
    stored = {str(r.run_date): r.total_items_sold for r in gold.report_history(spark, lake, "cup").collect()}
    assert stored == {"2023-03-03": 1}
    assert gold.report_history(spark, lake, "saucer").count() == 0


def test_batches_at_any_depth_keep_columns_that_only_some_have(spark, scratch):
    stage = f"{scratch}/stage/hits"
    first = spark.createDataFrame([hit(1, "2022-01-01")], HIT_FEED)
    first.write.parquet(f"{stage}/first")
    first.selectExpr("* except(currency)", "'x' AS referrer", "1 AS score").write.parquet(f"{stage}/2023/week 1/second")
    first.selectExpr("* except(hit_time_gmt)", "'' AS hit_time_gmt", "'high' AS score").write.parquet(f"{stage}/2023/a/b/year=9/third")
    rows = {r.source_batch: r for r in read_batches(spark, stage, HIT_FEED).collect()}
    assert set(rows) == {"first", "second", "third"}
    assert rows["second"].currency is None and rows["second"].referrer == "x" and rows["first"].referrer is None
    assert (rows["first"].score, rows["second"].score, rows["third"].score) == (None, "1", "high")
    assert rows["third"].hit_time_gmt is None and rows["first"].hit_time_gmt == seconds("2022-01-01", 60)
    assert read_batches(spark, f"{scratch}/nothing", HIT_FEED).count() == 0


def test_staged_load_counts_batches_and_reruns_without_change(spark, scratch):
    source = shop(spark, f"{scratch}/exports")
    lake = Lake(f"{scratch}/lake")
    once = rows_of(staged.staged_batch_load(spark, source, root=lake.root))
    assert ("hit_feed", "06-29-2023-06-30-2023", DAY("2023-06-30"), 2) in once and sum(r[3] for r in once) == 10
    held = rows_of(spark.read.parquet(lake.bronze("clickstream")))
    assert rows_of(staged.staged_batch_load(spark, source, root=lake.root)) == once
    assert rows_of(spark.read.parquet(lake.bronze("clickstream"))) == held
    # A folder that someone else lays into stage is loaded too, and staging again leaves it alone.
    extra = spark.createDataFrame([hit(9, "2021-03-01")], HIT_FEED)
    extra.write.parquet(f"{lake.stage('hit_feed')}/by hand/march")
    again = rows_of(staged.staged_batch_load(spark, source, root=lake.root))
    assert set(again) - set(once) == {("hit_feed", "march", DAY("2021-03-01"), 1)}


def test_visitor_summaries_answer_any_range_and_take_new_hits(spark, scratch):
    lake = Lake(scratch)
    days = [f"2023-01-{d:02}" for d in range(1, 11)]
    # Visitor v comes on days v % 10 and v % 7.
    visits = [(v, d) for v in range(3000) for d in {v % 10, v % 7}]
    hits = spark.createDataFrame([hit(i, days[d], visitor=v) for i, (v, d) in enumerate(visits)], HIT_FEED)
    reach.add_hits(lake, hits.where("utc_date <= '2023-01-06'"))
    before = {r.utc_date: bytes(r.visitors) for r in reach.stored_summaries(spark, lake).collect()}
    reach.add_hits(lake, hits.where("utc_date >= '2023-01-06'"))
    reach.add_hits(lake, hits.where("utc_date >= '2023-01-06'"))
    after = {r.utc_date: bytes(r.visitors) for r in reach.stored_summaries(spark, lake).collect()}
    assert len(after) == 10 and all(after[d] == s for d, s in before.items() if str(d) < "2023-01-06")
    for lo, hi in ((0, 0), (2, 4), (0, 9), (5, 8)):
        exact = len({v for v, d in visits if lo <= d <= hi})
        found = reach.visitors_between(spark, lake, days[lo], days[hi]).first()[0]
        assert abs(found - exact) <= max(0.05 * exact, 50)
    assert reach.visitors_between(spark, lake, "2020-01-01", "2020-02-01").first()[0] == 0
    reached = {(str(r.utc_date), r.window_days): r.est_visitors for r in reach.approx.visitor_reach(reach.stored_summaries(spark, lake)).collect()}
    assert len(reached) == 20
    exact = len({v for v, d in visits if 2 <= d <= 8})
    assert abs(reached["2023-01-09", 7] - exact) <= 0.05 * exact


def test_customer_records_let_each_column_win_by_itself_and_are_replaced(spark, scratch):
    source = write_exports(
        spark, f"{scratch}/exports",
        shoppers=[(" Ann@Example.com", "Ann", None, "old", DAY("2020-01-01"), DAY("2023-07-12")),
                  ("ann@example.com", None, "NL", "b", DAY("2020-01-02"), DAY("2023-07-14")),
                  ("ANN@example.com ", "Zoe", "BE", "a", DAY("2020-01-03"), DAY("2023-07-14")), ("  ", "X", "NL", "a", DAY("2020-01-01"), DAY("2023-07-14"))],
        shop_transactions=[transaction(1, "2023-02-01", "ann@example.com"), transaction(1, "2023-02-02", "ANN@EXAMPLE.COM"),
                           transaction(2, "2023-01-01", "ann@example.com", kind="return"), transaction(3, "2023-01-01", "bob@example.com", kind="return"),
                           transaction(4, "2023-01-01", None)],
    )
    for _ in range(2):
        found = rows_of(silver.customer_master_refresh(spark, source, root=f"{scratch}/lake"))
        assert found == [
            ("ann@example.com", 4, "Zoe", "BE", "a", DAY("2020-01-02"), 1, DAY("2023-02-01"), DAY("2023-02-02")),
            ("bob@example.com", 1, None, None, None, None, 0, None, None)]
