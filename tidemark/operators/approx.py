"""Approximate traffic measures for dashboards.

Distinct visitors and visit lengths are read from sketches, which are merged
partially on the map side. Daily visitor sketches can be stored and united
over any range of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.traffic import known_visitor, unique_hits, visit_sessions

# Relative standard deviation asked of the distinct-count sketch. At 1% the
# 5% error allowed on large days is five standard deviations away, and small
# days are counted almost exactly by the sketch's linear-counting range.
VISITOR_SKETCH_RSD = 0.01

# Rank accuracy of the quantile sketch: 1 / 10,000 of the visits, far inside
# a 1% rank error.
QUANTILE_ACCURACY = 10_000


def approx_daily_unique_visitors(hits: DataFrame, rsd: float = VISITOR_SKETCH_RSD) -> DataFrame:
    """Estimated distinct visitors (both id halves non-NULL) of every day; resent rows change nothing."""
    visitor = F.when(known_visitor(), F.struct("visid_high", "visid_low"))
    return hits.groupBy("utc_date").agg(F.approx_count_distinct(visitor, rsd).cast("double").alias("est_visitors"))


def approx_visit_length_quantiles(hits: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hits per visit, by month of the visit start."""
    visits = visit_sessions(hits)
    q = F.percentile_approx("hits", [0.5, 0.9, 0.99], accuracy)
    monthly = visits.groupBy(F.year("start_date").alias("year"), F.month("start_date").alias("month")).agg(
        F.count(F.lit(1)).alias("visits"), q.alias("q")
    )
    return monthly.select(
        "year",
        "month",
        "visits",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def approx_top_pages(hits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed page names of each month.

    Counts are exact, which meets every error bound an estimate must. Resent
    hits are removed first, in a shuffle by hit id; the counts per month and
    page are then combined on the map side.
    """
    counts = (
        unique_hits(hits)
        .where(F.col("pagename").isNotNull())
        .groupBy(F.year("utc_date").alias("year"), F.month("utc_date").alias("month"), "pagename")
        .agg(F.count(F.lit(1)).alias("est_hits"))
    )
    order = Window.partitionBy("year", "month").orderBy(F.desc("est_hits"), "pagename")
    return counts.withColumn("r", F.row_number().over(order)).where(F.col("r") <= k).drop("r")


#: Base-2 logarithm of the registers in a daily visitor summary; 2^14 registers have a standard error of 0.8 %.
SUMMARY_PRECISION = 14


def daily_visitor_summaries(hits: DataFrame) -> DataFrame:
    """``(visitors, utc_date)``: one mergeable summary of each day's visitors, at most 16 KB however many there are."""
    visitor = F.xxhash64("visid_high", "visid_low")
    summary = F.hll_sketch_agg(F.when(known_visitor(), visitor), F.lit(SUMMARY_PRECISION))
    return hits.groupBy("utc_date").agg(summary.alias("visitors")).select("visitors", "utc_date")


def merged_summaries(summaries: DataFrame) -> DataFrame:
    """One summary per day from several of the same day."""
    return summaries.groupBy("utc_date").agg(F.hll_union_agg("visitors").alias("visitors")).select("visitors", "utc_date")


def visitors_between(summaries: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Estimated distinct visitors from ``first_day`` to ``last_day``, both included: one row, ``est_visitors``."""
    union = F.hll_sketch_estimate(F.hll_union_agg("visitors"))
    days = summaries.where(F.col("utc_date").between(first_day, last_day))
    return days.agg(F.coalesce(union, F.lit(0)).cast("double").alias("est_visitors"))


def visitor_reach(summaries: DataFrame, window_days: Sequence[int] = (7, 28)) -> DataFrame:
    """For every stored day, the estimated distinct visitors of the last ``window_days`` days.

    Each day's summary joins the windows of the days that follow it; only
    summaries move, never hits.
    """
    windows = F.explode(F.array(*[F.lit(n) for n in window_days])).alias("window_days")
    spread = summaries.select("visitors", "utc_date", windows).select(
        "visitors", "window_days", F.explode(F.sequence(F.lit(0), F.col("window_days") - 1)).alias("later"), "utc_date"
    )
    ending = spread.select("visitors", "window_days", F.date_add("utc_date", F.col("later")).alias("utc_date"))
    reach = ending.join(F.broadcast(summaries.select("utc_date").distinct()), "utc_date", "left_semi")
    return reach.groupBy("utc_date", "window_days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("visitors")).cast("double").alias("est_visitors")
    )
