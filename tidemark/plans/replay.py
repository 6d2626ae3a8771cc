"""The daily transactions refresh, run day after day in one lake.

Every run sees only the export rows that had arrived by the end of its day.
Finished days are noted next to bronze, so a stopped replay resumes at its
first unfinished day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans import bronze, promotions
from tidemark.plans.gold import arrived_before
from tidemark.sources.layers import Lake, read_table
from tidemark.sources.tables import read_export

FIRST_RUN = "2023-07-02"
LAST_RUN = "2023-07-15"
LOG = "_replayed_days"
LOG_SCHEMA = T.StructType(
    [
        T.StructField("as_of", T.DateType()),
        T.StructField("mark", T.DateType()),
        T.StructField("bronze_rows", T.LongType()),
        T.StructField("missed_rows", T.LongType()),
    ]
)
DAY = dt.timedelta(days=1)


def replayed_days(spark: SparkSession, lake: Lake) -> DataFrame:
    """What each finished run found and left: one row per run day."""
    return read_table(spark, lake.bronze(LOG), LOG_SCHEMA)


def run_day(lake: Lake, export: DataFrame, as_of: dt.date, seen_until: dt.date | None) -> None:
    """Promote the export as it stood at the end of ``as_of`` and note the outcome.

    ``seen_until`` is the day of the run before. Rows that arrived after it,
    but are dated before the first day this run promotes, came too late.
    """
    spark = export.sparkSession
    arrived = arrived_before(export, "loaded_at", as_of + DAY)
    bronze.promote_transactions(lake, arrived, as_of)
    mark = promotions.mark_before(spark, lake, bronze.TRANSACTIONS_TABLE, as_of)
    late = arrived.where(F.col("utc_date") < F.lit(mark.isoformat() if mark else None).cast("date"))
    missed = late.count() - (arrived_before(late, "loaded_at", seen_until + DAY).count() if seen_until else 0)
    rows = bronze.bronze_transactions(spark, lake).count()
    entry = spark.createDataFrame([(as_of, mark, rows, missed)], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(lake.bronze(LOG))


def replay(lake: Lake, export: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Run every day from ``first`` to ``last`` that has no finished run yet; return the runs of these days."""
    spark = export.sparkSession
    first, last = dt.date.fromisoformat(str(first)), dt.date.fromisoformat(str(last))
    finished = {r["as_of"] for r in replayed_days(spark, lake).select("as_of").collect()}
    for offset in range((last - first).days + 1):
        day = first + offset * DAY
        if day not in finished:
            run_day(lake, export, day, max((d for d in finished if d < day), default=None))
            finished.add(day)
    return replayed_days(spark, lake).where(F.col("as_of").between(F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date")))


def daily_refresh_replay(
    spark: SparkSession, source_dir: str, first: str = FIRST_RUN, last: str = LAST_RUN, root: str | None = None
) -> DataFrame:
    """Replay the daily refresh of bronze transactions and report what each day gained and missed."""
    lake = bronze.seeded_lake(spark, "daily-replay", source_dir, (bronze.TRANSACTIONS_TABLE,), root)
    return replay(lake, read_export(spark, source_dir, "transaction_increment"), first, last)
