"""Reconciliation of clickstream counts against outside daily control totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import broadcast_if_small


def daily_unique_counts(hits: DataFrame) -> DataFrame:
    """Exact distinct visitors and hits per day; an id with a NULL half is skipped."""
    return hits.groupBy("utc_date").agg(
        F.count_distinct("visid_high", "visid_low").alias("unique_visitors"),
        F.count_distinct("hitid_high", "hitid_low").alias("unique_hits"),
    )


def traffic_reconciliation(hits: DataFrame, controls: DataFrame) -> DataFrame:
    """Daily unique visitors and hits against the control totals, with the differences.

    The controls hold one row per day (repeated days are exact copies), so
    the broadcast side is bounded by the number of days.
    """
    daily = daily_unique_counts(hits)
    control = broadcast_if_small(controls.dropDuplicates(["utc_date"]).select("utc_date", "api_visitors", "api_hits"))
    return daily.join(control, "utc_date", "left").select(
        "utc_date",
        "unique_visitors",
        "api_visitors",
        (F.col("api_visitors") - F.col("unique_visitors")).alias("visitor_difference"),
        "unique_hits",
        "api_hits",
        (F.col("api_hits") - F.col("unique_hits")).alias("hit_difference"),
    )
