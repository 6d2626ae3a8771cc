"""Gold sales reports: the month-over-month report stored per product name."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import sales
from tidemark.plans.sales import DEFAULT_PRODUCT, MOM_SALES_REPORT_SQL
from tidemark.sources.layers import Lake, job_lake, read_table, write_whole
from tidemark.sources.tables import SALES_REPORT, read_source

ORDER = ("transaction_year", "transaction_month")


def report_name(name: str) -> str:
    """Folder name of a product's report; characters with a meaning in paths and patterns are escaped."""
    return f"sales_report_{quote(name, safe=' ')}"


def refresh_gold_report(
    lake: Lake,
    silver: DataFrame,
    names: DataFrame,
    catalog: DataFrame,
    name: str = DEFAULT_PRODUCT,
    lo: str = sales.DEFAULT_LO,
    hi: str = sales.DEFAULT_HI,
) -> DataFrame:
    """Compute the report of one product name, replace ``sales_report_<name>`` in gold, read it back."""
    spark = silver.sparkSession
    report = sales.mom_sales_report(silver, names, catalog, name, lo, hi)
    path = lake.gold(report_name(name))
    write_whole(report, path, ORDER)
    return read_table(spark, path, SALES_REPORT).orderBy(*ORDER)


def gold_report_refresh(
    spark: SparkSession,
    source_dir: str,
    name: str = DEFAULT_PRODUCT,
    lo: str = sales.DEFAULT_LO,
    hi: str = sales.DEFAULT_HI,
    root: str | None = None,
) -> DataFrame:
    """Store the month-over-month report of a product in gold and return it read back."""
    lake = job_lake(spark, "gold-report", root)
    return refresh_gold_report(
        lake,
        read_source(spark, source_dir, "shop_transactions"),
        read_source(spark, source_dir, "product_names"),
        read_source(spark, source_dir, "product_catalog"),
        name,
        lo,
        hi,
    )


#: Run dates of the stored history when none are given.
RUN_DATES = ("2023-04-01", "2023-07-15")

REPORT_HISTORY = T.StructType([T.StructField("run_date", T.DateType()), *SALES_REPORT.fields])


def arrived_before(rows: DataFrame, column: str, day: dt.date) -> DataFrame:
    """Rows whose timestamp in ``column`` lies before the start of ``day`` in UTC."""
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    return rows.where(F.col(column) < F.timestamp_seconds(F.lit(int(start.timestamp()))))


def store_report_of_run(
    lake: Lake,
    silver: DataFrame,
    names: DataFrame,
    catalog: DataFrame,
    run_date: str | dt.date,
    name: str = DEFAULT_PRODUCT,
    lo: str = sales.DEFAULT_LO,
    hi: str = sales.DEFAULT_HI,
) -> None:
    """Store the report that a run on ``run_date`` gives, from the rows and prices that had arrived before that day.

    Every run date has a folder of its own below the product's history, so
    repeating a run replaces its report alone, even if nothing is left in it.
    """
    day = dt.date.fromisoformat(str(run_date))
    known_prices = catalog.where(F.col("snapshot_date") < F.lit(day.isoformat()).cast("date"))
    report = sales.mom_sales_report(arrived_before(silver, "loaded_at", day), names, known_prices, name, lo, hi)
    write_whole(report, f"{lake.gold(history_name(name))}/run_date={day.isoformat()}", ORDER)


def history_name(name: str) -> str:
    return f"{report_name(name)}_history"


def report_history(spark: SparkSession, lake: Lake, name: str = DEFAULT_PRODUCT) -> DataFrame:
    """The stored reports of a product name from all runs, one row per run date and month."""
    return read_table(spark, lake.gold(history_name(name)), REPORT_HISTORY)


def gold_report_history(
    spark: SparkSession,
    source_dir: str,
    name: str = DEFAULT_PRODUCT,
    lo: str = sales.DEFAULT_LO,
    hi: str = sales.DEFAULT_HI,
    run_dates: Sequence[str | dt.date] = RUN_DATES,
    root: str | None = None,
) -> DataFrame:
    """Store a product's report once per run date and return its whole stored history."""
    lake = job_lake(spark, "gold-history", root)
    tables = [read_source(spark, source_dir, t) for t in ("shop_transactions", "product_names", "product_catalog")]
    for run_date in run_dates:
        store_report_of_run(lake, *tables, run_date, name, lo, hi)
    return report_history(spark, lake, name)


# Reference SQL: the direct report of every run date, over the rows that had arrived before it.
def _report_as_of(day: str) -> str:
    arrived = f"(SELECT * FROM shop_transactions WHERE loaded_at < TIMESTAMPTZ '{day} 00:00:00+00')"
    priced = f"(SELECT * FROM product_catalog WHERE snapshot_date < DATE '{day}')"
    report = MOM_SALES_REPORT_SQL.replace("shop_transactions", arrived).replace("product_catalog", priced)
    return f"SELECT DATE '{day}' AS run_date, r.* FROM ({report}) r"


GOLD_REPORT_HISTORY_SQL = " UNION ALL ".join(_report_as_of(day) for day in RUN_DATES)

# Reference SQL: the stored report holds exactly the rows of the direct report.
GOLD_REPORT_REFRESH_SQL = MOM_SALES_REPORT_SQL
