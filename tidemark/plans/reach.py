"""Distinct visitors of any range of days, from small daily summaries kept in gold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import approx
from tidemark.session import materialize
from tidemark.sources.layers import Lake, job_lake, read_table, write_days
from tidemark.sources.tables import read_source

TABLE = "daily_visitors"
SCHEMA = T.StructType([T.StructField("visitors", T.BinaryType()), T.StructField("utc_date", T.DateType())])


def stored_summaries(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_table(spark, lake.gold(TABLE), SCHEMA)


def add_hits(lake: Lake, hits: DataFrame) -> None:
    """Add hits to the stored summaries of their days; the summaries of other days stay untouched.

    A summary holds each visitor once, so hits that come again, or a rerun
    after a stop, change nothing.
    """
    new = materialize(approx.daily_visitor_summaries(hits))
    days = [r["utc_date"].isoformat() for r in new.select("utc_date").distinct().collect()]
    held = stored_summaries(hits.sparkSession, lake).where(F.col("utc_date").isin(days))
    write_days(materialize(approx.merged_summaries(new.unionByName(held))), lake.gold(TABLE))


def visitors_between(spark: SparkSession, lake: Lake, first_day: str | dt.date, last_day: str | dt.date) -> DataFrame:
    """Estimated distinct visitors of a range of days, both ends included, without reading hits."""
    bounds = [F.lit(str(day)).cast("date") for day in (first_day, last_day)]
    return approx.visitors_between(stored_summaries(spark, lake), *bounds)


def visitor_reach(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store the visitor summaries of all days and estimate each day's visitors of the last 7 and 28 days."""
    lake = job_lake(spark, "visitor-reach", root)
    add_hits(lake, read_source(spark, source_dir, "hit_feed"))
    return approx.visitor_reach(stored_summaries(spark, lake))
