"""Daily refreshes of a lasting lake: replayed days and the monthly units kept in gold."""

import datetime as dt

import pytest

from exports import DAY, rows_of, transaction, write_exports
from tidemark.operators import sales
from tidemark.plans import bronze, replay, units
from tidemark.sources.layers import Lake


def loaded(day):
    return dt.datetime.combine(DAY(day), dt.time(9), dt.timezone.utc)


def shop(spark, folder):
    return write_exports(
        spark, folder,
        shop_transactions=[transaction(1, "2023-05-02"), transaction(1, "2023-05-02"), transaction(2, "2023-06-30", "b@example.com")],
        transaction_increment=[
            transaction(3, "2023-07-01", "c@example.com", loaded=loaded("2023-07-01")),
            transaction(4, "2023-07-02", "d@example.com", ("p2",), loaded=loaded("2023-07-02")),
            # Two rows that come after bronze has passed their day, one of them twice.
            transaction(5, "2023-06-29", "e@example.com", loaded=loaded("2023-07-03")),
            transaction(6, "2023-07-01", "f@example.com", loaded=loaded("2023-07-04")),
            transaction(6, "2023-07-01", "f@example.com", loaded=loaded("2023-07-04")),
            transaction(7, "2023-07-03", "a@example.com", kind="return", loaded=loaded("2023-07-04")),
        ],
    )


EXPECTED = [
    (DAY("2023-07-02"), DAY("2023-06-30"), 4, 0),
    (DAY("2023-07-03"), DAY("2023-07-01"), 5, 1),
    (DAY("2023-07-04"), DAY("2023-07-02"), 6, 2),
    (DAY("2023-07-05"), DAY("2023-07-03"), 6, 0),
]


def test_replay_resumes_at_its_first_unfinished_day(spark, scratch, monkeypatch):
    source = shop(spark, f"{scratch}/exports")
    root, promote, runs = f"{scratch}/lake", bronze.promote_transactions, []

    def stop_after_third(lake, export, as_of):
        written = promote(lake, export, as_of)
        runs.append(as_of)
        if len(runs) == 3:
            raise RuntimeError("stopped")
        return written

    monkeypatch.setattr(bronze, "promote_transactions", stop_after_third)
    with pytest.raises(RuntimeError, match="stopped"):
        replay.daily_refresh_replay(spark, source, "2023-07-02", "2023-07-05", root)
    report = replay.daily_refresh_replay(spark, source, "2023-07-02", "2023-07-05", root)
    assert rows_of(report) == EXPECTED
    assert [d.day for d in runs] == [2, 3, 4, 4, 5]
    before = rows_of(bronze.bronze_transactions(spark, Lake(root)))
    assert rows_of(replay.daily_refresh_replay(spark, source, "2023-07-02", "2023-07-05", root)) == EXPECTED
    assert rows_of(bronze.bronze_transactions(spark, Lake(root))) == before


def test_monthly_units_rewrite_only_months_that_changed(spark, scratch, monkeypatch):
    source = shop(spark, f"{scratch}/exports")
    lake, written = Lake(f"{scratch}/lake"), []
    write = units.write_days

    def note(df, *args, **kwargs):
        written.append(sorted(r.month_start.isoformat() for r in df.select("month_start").distinct().collect()))
        write(df, *args, **kwargs)

    monkeypatch.setattr(units, "write_days", note)
    # The return of July takes back the purchases of May: their month keeps a row, of zero units.
    changed = units.gold_units_refresh(spark, source, root=lake.root)
    assert rows_of(changed) == [("p1", 2023, 5, 2, 0), ("p1", 2023, 7, None, 2), ("p2", 2023, 7, None, 1)]
    assert written == [["2023-05-01", "2023-06-01"], ["2023-05-01", "2023-07-01"]]
    rows = sales.sale_units(bronze.bronze_transactions(spark, lake), "2020-03-01", "2023-07-14")
    rebuilt = sales.monthly_net_units(sales.ledger_entries(rows))
    assert rows_of(units.stored_units(spark, lake).drop("month_start")) == rows_of(rebuilt)
    assert rows_of(units.gold_units_refresh(spark, source, root=lake.root)) == []
    assert len(written) == 2


def test_a_month_left_without_units_is_cleared(spark, scratch):
    source = shop(spark, f"{scratch}/exports")
    lake = Lake(f"{scratch}/lake")
    rows = bronze.read_source(spark, source, "shop_transactions")
    units.refresh_monthly_units(lake, rows, "2023-01-01", "2023-12-31")
    changed = units.refresh_monthly_units(lake, rows.where("order_id = 1"), "2023-01-01", "2023-12-31")
    assert rows_of(changed) == [("p1", 2023, 6, 1, None)]
    assert rows_of(units.stored_units(spark, lake).select("transaction_month", "total_items_sold")) == [(5, 2)]
