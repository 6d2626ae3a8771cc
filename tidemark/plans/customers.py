"""Customer, product and dimension analytics jobs over a folder of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import customers
from tidemark.sources.tables import read_source


def _tx(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "shop_transactions")


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly purchase cohorts and their repeat buyers."""
    return customers.customer_cohort_retention(_tx(spark, source_dir))


def restatement_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose amount was restated across the two exports."""
    return customers.restatement_audit(_tx(spark, source_dir), read_source(spark, source_dir, "transaction_increment"))


def shopper_coverage_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction emails without a shopper record, per month."""
    return customers.shopper_coverage_check(_tx(spark, source_dir), read_source(spark, source_dir, "shoppers"))


def product_return_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units bought and returned per product and month."""
    return customers.product_return_rates(_tx(spark, source_dir))


def customer_return_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase and return activity of every customer email."""
    return customers.customer_return_profile(_tx(spark, source_dir))


def orphan_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned units without an earlier purchase to explain them."""
    return customers.orphan_returns(_tx(spark, source_dir))


def segment_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly purchase revenue by the customer's latest segment."""
    return customers.segment_monthly_revenue(_tx(spark, source_dir), read_source(spark, source_dir, "shoppers"))


def basket_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase baskets holding each pair of products."""
    return customers.basket_pair_counts(_tx(spark, source_dir))


def email_identity_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emails written several ways across transactions and shoppers."""
    return customers.email_identity_conflicts(_tx(spark, source_dir), read_source(spark, source_dir, "shoppers"))


def late_row_report(spark: SparkSession, source_dir: str, late_after_days: int = 2) -> DataFrame:
    """Late-landed transaction rows per table and business day."""
    return customers.late_row_report(_tx(spark, source_dir), "shop_transactions", late_after_days).unionByName(
        customers.late_row_report(
            read_source(spark, source_dir, "transaction_increment"), "transaction_increment", late_after_days
        )
    )


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price validity intervals built from catalog snapshots."""
    return customers.product_price_history(read_source(spark, source_dir, "product_catalog"))


def shopper_dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute versions of each shopper across snapshots."""
    return customers.shopper_dimension_history(read_source(spark, source_dir, "shoppers"))


# Reference SQL (DuckDB, over views named after the source tables).
CUSTOMER_COHORT_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT email, year(utc_date) * 12 + month(utc_date) - 1 AS m FROM shop_transactions
           WHERE transaction_type = 'purchase' AND email IS NOT NULL),
c AS (SELECT email, min(m) AS cohort FROM p GROUP BY email),
a AS (SELECT c.cohort, p.m - c.cohort AS months_since, count(DISTINCT p.email) AS active_customers
      FROM p JOIN c USING (email) GROUP BY ALL),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT printf('%04d-%02d', CAST(a.cohort // 12 AS INTEGER), CAST(a.cohort % 12 + 1 AS INTEGER)) AS cohort_month,
       CAST(months_since AS INTEGER) AS months_since, active_customers, cohort_size
FROM a JOIN s USING (cohort)
"""

RESTATEMENT_AUDIT_SQL = """
WITH b AS (SELECT order_id, transaction_type, loaded_at, total_purchase_usd AS amount FROM shop_transactions
           UNION ALL
           SELECT order_id, transaction_type, loaded_at, total_purchase_usd FROM transaction_increment),
v AS (SELECT DISTINCT * FROM b),
r AS (SELECT *, CASE WHEN amount IS NULL THEN 0 WHEN isnan(amount) THEN 2 ELSE 1 END AS k FROM v),
first AS (SELECT order_id, transaction_type, amount AS first_amount FROM r
          QUALIFY row_number() OVER (PARTITION BY order_id, transaction_type
                                     ORDER BY loaded_at, k DESC, CASE WHEN k = 1 THEN amount END DESC) = 1),
latest AS (SELECT order_id, transaction_type, amount AS latest_amount FROM r
           QUALIFY row_number() OVER (PARTITION BY order_id, transaction_type
                                      ORDER BY loaded_at DESC, k DESC, CASE WHEN k = 1 THEN amount END DESC) = 1),
g AS (SELECT order_id, transaction_type, count(*) AS versions FROM r GROUP BY ALL
      HAVING count(DISTINCT coalesce(CAST(amount AS VARCHAR), 'null')) >= 2)
SELECT g.order_id, g.transaction_type, g.versions, first.first_amount, latest.latest_amount
FROM g JOIN first ON first.order_id = g.order_id AND first.transaction_type IS NOT DISTINCT FROM g.transaction_type
       JOIN latest ON latest.order_id = g.order_id AND latest.transaction_type IS NOT DISTINCT FROM g.transaction_type
"""

SHOPPER_COVERAGE_CHECK_SQL = """
WITH known AS (SELECT DISTINCT email FROM shoppers),
t AS (SELECT CAST(year(utc_date) AS INTEGER) AS year, CAST(month(utc_date) AS INTEGER) AS month, email,
             email IS NOT NULL AND email NOT IN (SELECT email FROM known) AS unmatched
      FROM shop_transactions)
SELECT year, month, count(email) AS rows, count(*) FILTER (WHERE unmatched) AS unmatched_rows,
       count(DISTINCT CASE WHEN unmatched THEN email END) AS unmatched_emails,
       count(*) FILTER (WHERE email IS NULL) AS null_email_rows
FROM t GROUP BY year, month
"""

PRODUCT_RETURN_RATES_SQL = """
WITH u AS (SELECT transaction_type, utc_date, unnest(items) AS product_id FROM shop_transactions
           WHERE transaction_type IN ('purchase', 'return'))
SELECT product_id, CAST(year(utc_date) AS INTEGER) AS year, CAST(month(utc_date) AS INTEGER) AS month,
       count(*) FILTER (WHERE transaction_type = 'purchase') AS units_bought,
       count(*) FILTER (WHERE transaction_type = 'return') AS units_returned,
       count(*) FILTER (WHERE transaction_type = 'return')
           / nullif(count(*) FILTER (WHERE transaction_type = 'purchase'), 0) AS return_rate
FROM u GROUP BY ALL
"""

CUSTOMER_RETURN_PROFILE_SQL = """
SELECT email,
       count(*) FILTER (WHERE transaction_type = 'purchase') AS purchase_rows,
       count(*) FILTER (WHERE transaction_type = 'return') AS return_rows,
       CAST(coalesce(sum(coalesce(len(items), 0)) FILTER (WHERE transaction_type = 'purchase'), 0) AS BIGINT)
           AS units_bought,
       CAST(coalesce(sum(coalesce(len(items), 0)) FILTER (WHERE transaction_type = 'return'), 0) AS BIGINT)
           AS units_returned,
       min(utc_date) FILTER (WHERE transaction_type = 'purchase') AS first_purchase_date,
       max(utc_date) FILTER (WHERE transaction_type = 'purchase') AS last_purchase_date,
       max(utc_date) FILTER (WHERE transaction_type = 'return') AS last_return_date
FROM shop_transactions WHERE email IS NOT NULL GROUP BY email
"""

ORPHAN_RETURNS_SQL = """
WITH u AS (SELECT order_id, email, transaction_type, utc_date, unnest(items) AS product_id FROM shop_transactions
           WHERE transaction_type IN ('purchase', 'return'))
SELECT r.order_id, r.email, r.product_id, r.utc_date FROM u r
WHERE r.transaction_type = 'return' AND NOT EXISTS (
    SELECT 1 FROM u p WHERE p.transaction_type = 'purchase' AND p.product_id = r.product_id
      AND p.email = r.email AND p.utc_date <= r.utc_date)
"""

SEGMENT_MONTHLY_REVENUE_SQL = """
WITH latest AS (SELECT email, max(snapshot_date) AS d FROM shoppers GROUP BY email),
seg AS (SELECT s.email, min(s.segment) AS segment FROM shoppers s JOIN latest l
        ON l.email = s.email AND l.d = s.snapshot_date GROUP BY s.email)
SELECT CAST(year(t.utc_date) AS INTEGER) AS year, CAST(month(t.utc_date) AS INTEGER) AS month, seg.segment,
       count(*) AS purchase_rows,
       coalesce(sum(t.total_purchase_usd) FILTER (WHERE NOT isnan(t.total_purchase_usd)), 0.0) AS revenue
FROM shop_transactions t LEFT JOIN seg ON seg.email = t.email
WHERE t.transaction_type = 'purchase'
GROUP BY ALL
"""

BASKET_PAIR_COUNTS_SQL = """
WITH b AS (SELECT row_number() OVER () AS basket, items FROM shop_transactions WHERE transaction_type = 'purchase'),
p AS (SELECT DISTINCT basket, unnest(items) AS product_id FROM b)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets
FROM p x JOIN p y ON x.basket = y.basket AND x.product_id < y.product_id
GROUP BY ALL
"""

EMAIL_IDENTITY_CONFLICTS_SQL = """
WITH e AS (SELECT email, 1 AS t, 0 AS s FROM shop_transactions WHERE email IS NOT NULL
           UNION ALL SELECT email, 0, 1 FROM shoppers WHERE email IS NOT NULL)
SELECT lower(trim(email)) AS normalized_email, count(DISTINCT email) AS variants,
       CAST(sum(t) AS BIGINT) AS transaction_rows, CAST(sum(s) AS BIGINT) AS shopper_rows
FROM e GROUP BY ALL HAVING count(DISTINCT email) >= 2
"""

LATE_ROW_REPORT_SQL = """
SELECT table_name, utc_date, count(*) AS rows, count(*) FILTER (WHERE delay > 2) AS late_rows,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (SELECT 'shop_transactions' AS table_name, utc_date,
             CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - utc_date AS delay FROM shop_transactions
      UNION ALL
      SELECT 'transaction_increment', utc_date,
             CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - utc_date FROM transaction_increment)
GROUP BY ALL
"""

PRODUCT_PRICE_HISTORY_SQL = """
WITH d AS (SELECT product_id, snapshot_date, min(price) AS price FROM product_catalog
           WHERE price IS NOT NULL GROUP BY ALL),
f AS (SELECT *, CASE WHEN lag(price) OVER w IS DISTINCT FROM price THEN 1 ELSE 0 END AS changed
      FROM d WINDOW w AS (PARTITION BY product_id ORDER BY snapshot_date)),
v AS (SELECT *, sum(changed) OVER (PARTITION BY product_id ORDER BY snapshot_date) AS version FROM f),
s AS (SELECT product_id, version, min(snapshot_date) AS valid_from, any_value(price) AS price FROM v GROUP BY ALL)
SELECT product_id, price, valid_from,
       CAST(lead(valid_from) OVER w - 1 AS DATE) AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)
"""

SHOPPER_DIMENSION_HISTORY_SQL = """
SELECT email, full_name, country, segment, signup_date, min(snapshot_date) AS first_seen,
       max(snapshot_date) AS last_seen, count(DISTINCT snapshot_date) AS snapshots
FROM shoppers GROUP BY ALL
"""
