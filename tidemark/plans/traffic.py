"""Clickstream analytics jobs over a folder of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import approx, attribution, traffic
from tidemark.sources.tables import read_source


def _hits(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "hit_feed")


def daily_traffic_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily hits, visitors, visits, new visitors and hits per visit."""
    return traffic.daily_traffic_summary(_hits(spark, source_dir))


def visit_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per visit with its length, duration and entry and exit pages."""
    return traffic.visit_sessions(_hits(spark, source_dir))


def campaign_daily_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily hits, visits and visitors per campaign code."""
    return traffic.campaign_daily_traffic(_hits(spark, source_dir))


def traffic_breakdown_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly hits by currency and operating system with subtotals."""
    return traffic.traffic_breakdown_rollup(_hits(spark, source_dir))


def page_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily visits reaching each step of the product-to-order funnel."""
    return traffic.page_funnel(_hits(spark, source_dir))


def heavy_visitors(spark: SparkSession, source_dir: str, threshold: int = 200) -> DataFrame:
    """Visitors with crawler-like daily hit volumes."""
    return traffic.heavy_visitors(_hits(spark, source_dir), threshold)


def clock_skew_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily counts of hits with a missing or far-off device clock."""
    return traffic.clock_skew_report(_hits(spark, source_dir))


def visitor_first_touch_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """First campaign of each visitor, for first-touch attribution."""
    return traffic.visitor_first_touch_campaign(_hits(spark, source_dir))


def page_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each page is followed by each other page within a visit."""
    return traffic.page_transitions(_hits(spark, source_dir))


def campaign_conversion_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly visits per campaign and the share that ends in an order."""
    return traffic.campaign_conversion(_hits(spark, source_dir))


def product_view_to_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly product page views against purchased units."""
    return traffic.product_view_to_purchase(
        _hits(spark, source_dir), read_source(spark, source_dir, "shop_transactions")
    )


def approx_daily_unique_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based estimate of daily unique visitors."""
    return approx.approx_daily_unique_visitors(_hits(spark, source_dir))


def approx_visit_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantiles of hits per visit by month."""
    return approx.approx_visit_length_quantiles(_hits(spark, source_dir))


def approx_top_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most viewed page names of each month."""
    return approx.approx_top_pages(_hits(spark, source_dir))


def campaign_path_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit for orders, shared among all campaigns on the visitors' way to them."""
    return attribution.campaign_path_attribution(_hits(spark, source_dir))


# Reference SQL (DuckDB, over views named after the source tables).
_HITS = "hits AS (SELECT DISTINCT * FROM hit_feed)"
_DAY = "(DATE '1970-01-01' + CAST(floor({x} / 86400) AS INTEGER))"

DAILY_TRAFFIC_SUMMARY_SQL = f"""
WITH {_HITS}
SELECT utc_date, count(*) AS hits,
       count(DISTINCT visid_high || ':' || visid_low) AS visitors,
       count(DISTINCT visid_high || ':' || visid_low || ':' || visit_start_time_gmt) AS visits,
       count(DISTINCT CASE WHEN {_DAY.format(x='first_hit_time_gmt')} = utc_date
                           THEN visid_high || ':' || visid_low END) AS new_visitors,
       count(*) / nullif(count(DISTINCT visid_high || ':' || visid_low || ':' || visit_start_time_gmt), 0)
           AS hits_per_visit
FROM hits GROUP BY utc_date
"""

VISIT_SESSIONS_SQL = f"""
WITH {_HITS}
SELECT visid_high, visid_low, visit_start_time_gmt, {_DAY.format(x='visit_start_time_gmt')} AS start_date,
       count(*) AS hits, min(hit_time_gmt) AS first_hit_time, max(hit_time_gmt) AS last_hit_time,
       max(hit_time_gmt) - min(hit_time_gmt) AS duration_seconds,
       min({{'t': hit_time_gmt, 'h': hitid_high, 'l': hitid_low, 'p': pagename}}).p AS entry_page,
       max({{'t': hit_time_gmt, 'h': hitid_high, 'l': hitid_low, 'p': pagename}}).p AS exit_page
FROM hits WHERE visid_high IS NOT NULL AND visid_low IS NOT NULL
GROUP BY visid_high, visid_low, visit_start_time_gmt
"""

CAMPAIGN_DAILY_TRAFFIC_SQL = f"""
WITH {_HITS}
SELECT utc_date, campaign, count(*) AS hits,
       count(DISTINCT visid_high || ':' || visid_low || ':' || visit_start_time_gmt) AS visits,
       count(DISTINCT visid_high || ':' || visid_low) AS visitors
FROM hits GROUP BY utc_date, campaign
"""

TRAFFIC_BREAKDOWN_ROLLUP_SQL = f"""
WITH {_HITS}
SELECT CAST(CASE grouping_id(year_month, currency, os) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END
            AS INTEGER) AS level,
       year_month, currency, os, count(*) AS hits
FROM (SELECT strftime(utc_date, '%Y-%m') AS year_month, currency, os FROM hits)
GROUP BY ROLLUP (year_month, currency, os)
"""

PAGE_FUNNEL_SQL = f"""
WITH {_HITS},
s AS (
    SELECT visid_high, visid_low, visit_start_time_gmt, hit_time_gmt,
           CASE lower(trim(pagename)) WHEN 'product detail' THEN 1 WHEN 'cart' THEN 2
                WHEN 'checkout' THEN 3 WHEN 'order confirmation' THEN 4 END AS step
    FROM hits WHERE visid_high IS NOT NULL AND visid_low IS NOT NULL),
s1 AS (SELECT visid_high, visid_low, visit_start_time_gmt, min(hit_time_gmt) AS t FROM s WHERE step = 1
       GROUP BY ALL),
s2 AS (SELECT a.visid_high, a.visid_low, a.visit_start_time_gmt, min(b.hit_time_gmt) AS t
       FROM s1 a JOIN s b USING (visid_high, visid_low, visit_start_time_gmt)
       WHERE b.step = 2 AND b.hit_time_gmt >= a.t GROUP BY ALL),
s3 AS (SELECT a.visid_high, a.visid_low, a.visit_start_time_gmt, min(b.hit_time_gmt) AS t
       FROM s2 a JOIN s b USING (visid_high, visid_low, visit_start_time_gmt)
       WHERE b.step = 3 AND b.hit_time_gmt >= a.t GROUP BY ALL),
s4 AS (SELECT a.visid_high, a.visid_low, a.visit_start_time_gmt, min(b.hit_time_gmt) AS t
       FROM s3 a JOIN s b USING (visid_high, visid_low, visit_start_time_gmt)
       WHERE b.step = 4 AND b.hit_time_gmt >= a.t GROUP BY ALL),
r AS (SELECT 1 AS step, * FROM s1 UNION ALL SELECT 2, * FROM s2 UNION ALL SELECT 3, * FROM s3
      UNION ALL SELECT 4, * FROM s4),
c AS (SELECT {_DAY.format(x='visit_start_time_gmt')} AS start_date, step, count(*) AS visits FROM r GROUP BY ALL),
names AS (SELECT * FROM (VALUES (1, 'product detail'), (2, 'cart'), (3, 'checkout'),
                                (4, 'order confirmation')) v(step, step_name))
SELECT d.start_date, CAST(n.step AS INTEGER) AS step, n.step_name, coalesce(c.visits, 0) AS visits
FROM (SELECT start_date FROM c WHERE step = 1) d, names n
LEFT JOIN c ON c.start_date = d.start_date AND c.step = n.step
"""

HEAVY_VISITORS_SQL = f"""
WITH {_HITS},
d AS (SELECT utc_date, count(*) AS n FROM hits GROUP BY utc_date)
SELECT h.utc_date, h.visid_high, h.visid_low, count(*) AS hits, count(*) / any_value(d.n) AS share
FROM hits h JOIN d USING (utc_date)
WHERE h.visid_high IS NOT NULL AND h.visid_low IS NOT NULL
GROUP BY h.utc_date, h.visid_high, h.visid_low HAVING count(*) >= 200
"""

CLOCK_SKEW_REPORT_SQL = f"""
WITH {_HITS}
SELECT utc_date, count(*) AS hits, count(*) FILTER (WHERE cust_hit_time_gmt IS NULL) AS missing_device_time,
       count(*) FILTER (WHERE abs(cust_hit_time_gmt - hit_time_gmt) > 86400) AS skewed_hits,
       max(abs(cust_hit_time_gmt - hit_time_gmt)) AS max_abs_skew
FROM hits GROUP BY utc_date
"""

VISITOR_FIRST_TOUCH_CAMPAIGN_SQL = f"""
WITH {_HITS}
SELECT visid_high, visid_low,
       min({{'t': hit_time_gmt, 'h': hitid_high, 'l': hitid_low, 'c': campaign}}).c AS first_campaign,
       min({{'t': hit_time_gmt, 'h': hitid_high, 'l': hitid_low, 'c': campaign}}).t AS first_campaign_time,
       count(DISTINCT campaign) AS campaigns
FROM hits WHERE visid_high IS NOT NULL AND visid_low IS NOT NULL AND campaign IS NOT NULL
GROUP BY visid_high, visid_low
"""

PRODUCT_VIEW_TO_PURCHASE_SQL = f"""
WITH {_HITS},
v AS (SELECT regexp_extract(page_url, '/p/([^?#/]*)', 1) AS product_id,
             CAST(year(utc_date) AS INTEGER) AS year, CAST(month(utc_date) AS INTEGER) AS month, count(*) AS views
      FROM hits WHERE contains(page_url, '/p/') GROUP BY ALL),
b AS (SELECT product_id, CAST(year(utc_date) AS INTEGER) AS year, CAST(month(utc_date) AS INTEGER) AS month,
             count(*) AS units_bought
      FROM (SELECT unnest(items) AS product_id, utc_date FROM shop_transactions
            WHERE transaction_type = 'purchase') GROUP BY ALL)
SELECT product_id, year, month, coalesce(views, 0) AS views, coalesce(units_bought, 0) AS units_bought,
       coalesce(units_bought, 0) / nullif(coalesce(views, 0), 0) AS conversion
FROM v FULL JOIN b USING (product_id, year, month)
"""

PAGE_TRANSITIONS_SQL = f"""
WITH {_HITS},
p AS (SELECT visid_high, visid_low, visit_start_time_gmt, hit_time_gmt, hitid_high, hitid_low,
             translate(trim(pagename, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS page
      FROM hits WHERE visid_high IS NOT NULL AND visid_low IS NOT NULL),
n AS (SELECT *, lead(page) OVER w AS to_page, lead(hitid_high) OVER w IS NOT NULL AS has_next FROM p
      WINDOW w AS (PARTITION BY visid_high, visid_low, visit_start_time_gmt ORDER BY hit_time_gmt, hitid_high, hitid_low)),
g AS (SELECT page AS from_page, to_page, count(*) AS transitions,
             count(DISTINCT (visid_high, visid_low, visit_start_time_gmt)) AS visits
      FROM n WHERE has_next GROUP BY ALL)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_page) AS share FROM g
"""

CAMPAIGN_CONVERSION_REPORT_SQL = f"""
WITH {_HITS},
v AS (SELECT visid_high, visid_low, visit_start_time_gmt,
             first(campaign ORDER BY hit_time_gmt, hitid_high, hitid_low) FILTER (campaign IS NOT NULL) AS campaign,
             coalesce(bool_or(translate(trim(pagename, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                              = 'order confirmation'), false) AS ordered
      FROM hits WHERE visid_high IS NOT NULL AND visid_low IS NOT NULL GROUP BY ALL)
SELECT CAST(year({_DAY.format(x="visit_start_time_gmt")}) AS INTEGER) AS year,
       CAST(month({_DAY.format(x="visit_start_time_gmt")}) AS INTEGER) AS month,
       campaign, count(*) AS visits, count(*) FILTER (ordered) AS order_visits,
       count(*) FILTER (ordered) / count(*) AS conversion
FROM v GROUP BY ALL
"""
