"""Clickstream analytics: daily traffic, visits, campaigns, funnels and clock checks.

The feed may resend a hit; copies of a hit id are identical rows, so
"one row per hit id" is a ``dropDuplicates`` on the id. Per-visit and
per-visitor values (first and last hits, entry pages) use ordered struct
minima and maxima, which Spark aggregates partially on the map side: a
crawler visit with millions of hits never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import ascii_lower, epoch_day, year_month_text

HIT_ID = ["hitid_high", "hitid_low"]
VISITOR = ["visid_high", "visid_low"]
VISIT = ["visid_high", "visid_low", "visit_start_time_gmt"]

# Steps of the product-to-order funnel, in order.
FUNNEL_STEPS = ("product detail", "cart", "checkout", "order confirmation")

#: Length of the stretches that a visit is cut into, in seconds.
STRETCH_SECONDS = 3_600

#: Most hits that one task sorts, where hits are spread by visit and stretch.
HITS_PER_TASK = 250_000


def unique_hits(hits: DataFrame) -> DataFrame:
    """One row per hit id."""
    return hits.dropDuplicates(HIT_ID)


def known_visitor() -> Column:
    return F.col("visid_high").isNotNull() & F.col("visid_low").isNotNull()


def _hit_order(*payload: Column) -> Column:
    """A struct ordered by (hit_time_gmt, hitid_high, hitid_low) carrying ``payload``."""
    return F.struct(F.col("hit_time_gmt"), F.col("hitid_high"), F.col("hitid_low"), *payload)


def daily_traffic_summary(hits: DataFrame) -> DataFrame:
    """Daily hits, visitors, visits, new visitors and hits per visit."""
    known = known_visitor()
    new_visitor = known & (epoch_day(F.col("first_hit_time_gmt")) == F.col("utc_date"))
    daily = hits.groupBy("utc_date").agg(
        F.count_distinct(*HIT_ID).alias("hits"),
        F.count_distinct(*VISITOR).alias("visitors"),
        F.count_distinct(*VISIT).alias("visits"),
        F.count_distinct(
            F.when(new_visitor, F.col("visid_high")), F.when(new_visitor, F.col("visid_low"))
        ).alias("new_visitors"),
    )
    return daily.withColumn("hits_per_visit", F.try_divide(F.col("hits").cast("double"), F.col("visits")))


def visit_sessions(hits: DataFrame) -> DataFrame:
    """One row per visit: hit count, first and last hit, duration, entry and exit page."""
    visits = (
        hits.where(known_visitor())
        .groupBy(*VISIT)
        .agg(
            F.count_distinct(*HIT_ID).alias("hits"),
            F.min("hit_time_gmt").alias("first_hit_time"),
            F.max("hit_time_gmt").alias("last_hit_time"),
            F.min(_hit_order(F.col("pagename"))).alias("entry"),
            F.max(_hit_order(F.col("pagename"))).alias("exit"),
        )
    )
    return visits.select(
        *VISIT,
        epoch_day(F.col("visit_start_time_gmt")).alias("start_date"),
        "hits",
        "first_hit_time",
        "last_hit_time",
        (F.col("last_hit_time") - F.col("first_hit_time")).alias("duration_seconds"),
        F.col("entry.pagename").alias("entry_page"),
        F.col("exit.pagename").alias("exit_page"),
    )


def campaign_daily_traffic(hits: DataFrame) -> DataFrame:
    """Daily hits, visits and visitors per campaign code (NULL is its own group)."""
    return hits.groupBy("utc_date", "campaign").agg(
        F.count_distinct(*HIT_ID).alias("hits"),
        F.count_distinct(*VISIT).alias("visits"),
        F.count_distinct(*VISITOR).alias("visitors"),
    )


def traffic_breakdown_rollup(hits: DataFrame) -> DataFrame:
    """Monthly hits by currency and operating system, with subtotals and a grand total.

    ``level`` is 0 for (month, currency, os), 1 for (month, currency), 2 for
    the month and 3 for everything.
    """
    rolled = (
        unique_hits(hits)
        .select(year_month_text(F.col("utc_date")).alias("year_month"), "currency", "os")
        .rollup("year_month", "currency", "os")
        .agg(F.count(F.lit(1)).alias("hits"), F.grouping_id().alias("gid"))
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3)
    return rolled.select(level.cast("int").alias("level"), "year_month", "currency", "os", "hits")


def page_funnel(hits: DataFrame, stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """Daily visits reaching each funnel step in order, by the visit's start date.

    A visit reaches step k when it has hits on steps 1..k with non-decreasing
    hit times. Visits are cut into stretches of time. A stretch is summed up
    by where it takes a visitor from each step, found from its distinct
    seconds and steps; a visit then follows these summaries in order. However
    many hits a visit has, no task holds more than a stretch's seconds or one
    summary per stretch.
    """
    page = ascii_lower(F.trim(F.col("pagename")))
    step = F.array_position(F.array(*[F.lit(s) for s in FUNNEL_STEPS]), page).cast("int")
    stretch = F.floor(F.col("hit_time_gmt") / stretch_seconds).alias("stretch")
    seen = hits.where(known_visitor()).select(*VISIT, stretch, F.struct("hit_time_gmt", step.alias("step")).alias("seen"))
    stretches = seen.where("seen.step > 0").groupBy(*VISIT, "stretch").agg(F.array_sort(F.collect_set("seen")).alias("seen"))

    def reached_from(start: int) -> Column:
        return F.aggregate("seen", F.lit(start), lambda at, s: F.when(s["step"] == at + 1, at + 1).otherwise(at))

    leads_to = F.array(*[reached_from(start) for start in range(len(FUNNEL_STEPS) + 1)])
    visits = stretches.select(*VISIT, F.struct("stretch", leads_to.alias("leads_to")).alias("summary")).groupBy(*VISIT).agg(
        F.array_sort(F.collect_list("summary")).alias("summaries")
    )
    reached = F.aggregate("summaries", F.lit(0), lambda at, s: F.get(s["leads_to"], at))
    counts = visits.groupBy(epoch_day(F.col("visit_start_time_gmt")).alias("start_date")).agg(
        *[F.count_if(reached >= i + 1).alias(f"reached_{i + 1}") for i in range(len(FUNNEL_STEPS))]
    )
    steps = [
        F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("step_name"), F.col(f"reached_{i + 1}").alias("visits"))
        for i, name in enumerate(FUNNEL_STEPS)
    ]
    return counts.where("reached_1 > 0").select("start_date", F.inline(F.array(*steps)))


def heavy_visitors(hits: DataFrame, threshold: int = 200) -> DataFrame:
    """Visitors with at least ``threshold`` hits on a day, with their share of that day's hits.

    Hits are counted once per day and visitor (NULL halves forming groups of
    their own); the day totals are sums of those counts, so both sides come
    from one deduplicated aggregate.
    """
    per_visitor = unique_hits(hits).groupBy("utc_date", *VISITOR).agg(F.count(F.lit(1)).alias("hits"))
    day_totals = per_visitor.groupBy("utc_date").agg(F.sum("hits").alias("day_hits"))
    heavy = per_visitor.where(known_visitor() & (F.col("hits") >= threshold))
    return heavy.join(day_totals, "utc_date").select(
        "utc_date", *VISITOR, "hits", (F.col("hits") / F.col("day_hits")).alias("share")
    )


def clock_skew_report(hits: DataFrame, max_skew_seconds: int = 86_400) -> DataFrame:
    """Daily hits whose device clock is missing or more than a day from the server time."""
    skew = F.abs(F.col("cust_hit_time_gmt") - F.col("hit_time_gmt"))
    return (
        unique_hits(hits)
        .groupBy("utc_date")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count_if(F.col("cust_hit_time_gmt").isNull()).alias("missing_device_time"),
            F.count_if(skew > max_skew_seconds).alias("skewed_hits"),
            F.max(skew).alias("max_abs_skew"),
        )
    )


def visitor_first_touch_campaign(hits: DataFrame) -> DataFrame:
    """The first campaign of each visitor and how many distinct campaigns reached them."""
    tagged = hits.where(known_visitor() & F.col("campaign").isNotNull())
    first = tagged.groupBy(*VISITOR).agg(
        F.min(_hit_order(F.col("campaign"))).alias("first"),
        F.count_distinct("campaign").alias("campaigns"),
    )
    return first.select(
        *VISITOR,
        F.col("first.campaign").alias("first_campaign"),
        F.col("first.hit_time_gmt").alias("first_campaign_time"),
        "campaigns",
    )


def product_page_id(url: Column) -> Column:
    """Product id in a product page URL: the text after the first ``/p/`` up to ``?``, ``#`` or ``/``."""
    return F.when(url.contains("/p/"), F.regexp_extract(url, r"/p/([^?#/]*)", 1))


def product_view_to_purchase(hits: DataFrame, transactions: DataFrame) -> DataFrame:
    """Monthly product page views against purchased units, per product."""
    views = (
        unique_hits(hits)
        .select(product_page_id(F.col("page_url")).alias("product_id"), "utc_date")
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id", F.year("utc_date").alias("year"), F.month("utc_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("views"))
    )
    bought = (
        transactions.where(F.col("transaction_type") == "purchase")
        .select(F.explode("items").alias("product_id"), "utc_date")
        .groupBy("product_id", F.year("utc_date").alias("year"), F.month("utc_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("units_bought"))
    )
    both = views.join(bought, ["product_id", "year", "month"], "full")
    return both.select(
        "product_id",
        "year",
        "month",
        F.coalesce("views", F.lit(0)).alias("views"),
        F.coalesce("units_bought", F.lit(0)).alias("units_bought"),
    ).withColumn("conversion", F.try_divide(F.col("units_bought").cast("double"), F.col("views")))


def spread(rows: DataFrame, n_rows: int, *keys: str, rows_per_task: int = HITS_PER_TASK) -> DataFrame:
    """Bring rows with equal keys together, in more partitions than the session's where these would grow too large."""
    parts = -(-n_rows // rows_per_task)
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, *keys) if parts > usual else rows.repartition(*keys)


def _steps_by_place(hits: DataFrame, n_hits: int, stretch_seconds: int) -> tuple[DataFrame, DataFrame]:
    """The steps inside stretches, with their stretch, and those from one stretch to the next."""
    page = ascii_lower(F.trim(F.col("pagename")))
    order = ("hit_time_gmt", *HIT_ID)
    stretch = ("visit", "stretch")
    cut = hits.where(known_visitor()).select(
        F.struct(*VISIT).alias("visit"),
        F.floor(F.col("hit_time_gmt") / stretch_seconds).alias("stretch"),
        *order,
        page.alias("page"),
    )
    unique = spread(cut, n_hits, *stretch).dropDuplicates([*stretch, *HIT_ID])
    next_hit = Window.partitionBy(*stretch).orderBy(*order)
    inside = unique.select(*stretch, "page", F.lead(F.struct("page")).over(next_hit).alias("next"))
    ends = unique.groupBy(*stretch).agg(
        F.min(F.struct(*order, "page")).alias("first"), F.max(F.struct(*order, "page")).alias("last")
    )
    next_stretch = Window.partitionBy("visit").orderBy("stretch")
    across = spread(ends, n_hits, "visit").select(
        "visit", F.col("last.page").alias("page"), F.lead(F.struct("first.page")).over(next_stretch).alias("next")
    )
    pages = (F.col("page").alias("from_page"), F.col("next.page").alias("to_page"))
    taken = F.col("next").isNotNull()
    return inside.where(taken).select(*stretch, *pages), across.where(taken).select("visit", *pages)


def page_steps(hits: DataFrame, stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """Every step of a visit from one hit's page to the next hit's: ``(visit, from_page, to_page)``.

    A crawler's visit can hold a large share of all hits, so visits are cut
    into stretches of time. Steps inside a stretch are found within it; the
    step into the next stretch is found among the stretches' last and first
    hits, of which a visit has only two per stretch. Copies of a hit fall
    into the same stretch and are dropped there, without a shuffle of their own.
    """
    inside, across = _steps_by_place(hits, hits.count(), stretch_seconds)
    return inside.drop("stretch").unionByName(across)


def page_transitions(hits: DataFrame) -> DataFrame:
    """How often each page follows each other page within a visit, in how many visits, and its share of the steps.

    Steps are summed per stretch, then per visit and page pair, before they meet across visits.
    """
    n_hits = hits.count()
    inside, across = _steps_by_place(hits, n_hits, STRETCH_SECONDS)
    step = ("visit", "from_page", "to_page")
    summed = inside.groupBy("stretch", *step).agg(F.count(F.lit(1)).alias("steps")).drop("stretch")
    steps = spread(summed.unionByName(across.withColumn("steps", F.lit(1).cast("bigint"))), n_hits, *step)
    per_visit = steps.groupBy(*step).agg(F.sum("steps").alias("steps"))
    pairs = per_visit.groupBy("from_page", "to_page").agg(
        F.sum("steps").cast("bigint").alias("transitions"), F.count(F.lit(1)).alias("visits")
    )
    leaving = F.sum("transitions").over(Window.partitionBy("from_page"))
    return pairs.withColumn("share", F.col("transitions") / leaving)


def visit_outcomes(hits: DataFrame) -> DataFrame:
    """Per visit: its first campaign (NULL without one) and whether it reached the order confirmation."""
    page = ascii_lower(F.trim(F.col("pagename")))
    first = F.min(F.when(F.col("campaign").isNotNull(), _hit_order(F.col("campaign"))))
    ordered = F.coalesce(F.max(page == F.lit(FUNNEL_STEPS[-1])), F.lit(False))
    visits = hits.where(known_visitor()).groupBy(*VISIT).agg(first.alias("first"), ordered.alias("ordered"))
    return visits.select(*VISIT, F.col("first.campaign").alias("campaign"), "ordered")


def campaign_conversion(hits: DataFrame) -> DataFrame:
    """Monthly visits per campaign and the share of them that reach the order confirmation."""
    start = epoch_day(F.col("visit_start_time_gmt"))
    monthly = visit_outcomes(hits).groupBy(F.year(start).alias("year"), F.month(start).alias("month"), "campaign").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if("ordered").alias("order_visits")
    )
    return monthly.withColumn("conversion", F.col("order_visits") / F.col("visits"))
