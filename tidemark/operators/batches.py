"""Calendar-year load batches of a date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def yearly_batch_list(start: str | dt.date, end: str | dt.date) -> list[tuple[int, dt.date, dt.date]]:
    """``(year, first_day, last_day)`` per calendar year of ``[start, end]``; empty when start is after end."""
    lo, hi = _as_date(start), _as_date(end)
    return [
        (y, max(lo, dt.date(y, 1, 1)), min(hi, dt.date(y, 12, 31)))
        for y in range(lo.year, hi.year + 1)
        if lo <= hi
    ]


def yearly_batches(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """The batches of :func:`yearly_batch_list` as a DataFrame, with ``MM-dd-yyyy`` labels."""
    lo = F.lit(str(start)).cast("date")
    hi = F.lit(str(end)).cast("date")
    years = spark.range(1).select(F.explode(F.sequence(F.year(lo), F.year(hi))).alias("batch_year")).where(lo <= hi)
    first = F.greatest(lo, F.make_date(F.col("batch_year"), F.lit(1), F.lit(1)))
    last = F.least(hi, F.make_date(F.col("batch_year"), F.lit(12), F.lit(31)))
    return years.select(
        F.col("batch_year").cast("int").alias("batch_year"),
        first.alias("first_day"),
        last.alias("last_day"),
        F.date_format(first, "MM-dd-yyyy").alias("first_label"),
        F.date_format(last, "MM-dd-yyyy").alias("last_label"),
    )


def yearly_load_batches(
    source: DataFrame, start: str | dt.date, end: str | dt.date, day_col: str = "utc_date"
) -> DataFrame:
    """Batches of ``[start, end]`` with the number of source rows each one carries."""
    spark = source.sparkSession
    lo = F.lit(str(start)).cast("date")
    hi = F.lit(str(end)).cast("date")
    counts = (
        source.where(F.col(day_col).between(lo, hi))
        .groupBy(F.year(day_col).cast("int").alias("batch_year"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        yearly_batches(spark, start, end)
        .join(counts, "batch_year", "left")
        .select(
            "batch_year", "first_day", "last_day", "first_label", "last_label",
            F.coalesce("rows", F.lit(0)).alias("rows"),
        )
    )
