"""Quality and reconciliation jobs over a folder of exported tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import merge, quality, reconcile, redelivery
from tidemark.sources.tables import SCHEMAS, SOURCE_TABLES, read_export, read_source

# Tables whose rows with equal values in these columns are exact copies.
COPY_KEYS = {"hit_feed": quality.HIT_KEY, "hit_feed_increment": quality.HIT_KEY}

# The key each fact table is expected to be unique on.
EXPECTED_KEYS = {
    "shop_transactions": ("order_id",),
    "transaction_increment": ("order_id",),
    "hit_feed": quality.HIT_KEY,
    "hit_feed_increment": quality.HIT_KEY,
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count and type of every column of every source table."""
    return _union([quality.null_profile(read_source(spark, source_dir, t), t) for t in SOURCE_TABLES])


def duplicate_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated whole rows per source table."""
    return _union(
        [quality.duplicate_row_count(read_source(spark, source_dir, t), t, COPY_KEYS.get(t)) for t in SOURCE_TABLES]
    )


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected-unique key values that occur on several rows, per fact table."""
    return _union(
        [quality.duplicate_keys(read_source(spark, source_dir, t), t, k) for t, k in EXPECTED_KEYS.items()]
    )


def clickstream_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Findings table profiling the clickstream."""
    return quality.clickstream_quality_report(read_source(spark, source_dir, "hit_feed"))


def transaction_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Findings table profiling the transactions."""
    return quality.transaction_quality_report(read_source(spark, source_dir, "shop_transactions"))


def schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns that differ between the stored and the incoming clickstream."""
    return quality.schema_drift(
        read_export(spark, source_dir, "hit_feed"), read_export(spark, source_dir, "hit_feed_increment")
    )


def traffic_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily exact visitors and hits against the control totals."""
    return reconcile.traffic_reconciliation(
        read_source(spark, source_dir, "hit_feed"), read_source(spark, source_dir, "traffic_controls")
    )


def basket_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions whose reported unit count disagrees with the basket."""
    return quality.basket_consistency_check(read_source(spark, source_dir, "shop_transactions"))


def dimension_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs, repeated rows and conflicting keys in every snapshot of the shoppers and the product catalog."""
    return _union(
        [quality.snapshot_findings(read_source(spark, source_dir, t), t, k) for t, k in quality.SNAPSHOT_KEYS.items()]
    )


#: Exports that carry the same records again: the first export, the later one and the key of their records.
REDELIVERIES = (
    ("hit_feed", "hit_feed_increment", merge.HIT_ID),
    ("shop_transactions", "transaction_increment", merge.TRANSACTION_KEY),
)


def redelivery_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column by column, how many records the later exports give a value that the first ones don't have."""
    return _union(
        [
            redelivery.redelivery_comparison(
                read_export(spark, source_dir, first), read_export(spark, source_dir, later), keys, first
            )
            for first, later, keys in REDELIVERIES
        ]
    )


# Reference SQL (DuckDB, over views named after the source tables).
_DUCK_TYPE = """CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
    WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'DOUBLE' THEN 'double'
    WHEN 'VARCHAR[]' THEN 'array<string>' ELSE 'timestamp' END"""


def _null_profile_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, u.column_name, c.column_type, u.null_count, r.n AS rows
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {table})
      ON COLUMNS(*) INTO NAME column_name VALUE null_count) u
JOIN (SELECT column_name, {_DUCK_TYPE} AS column_type FROM information_schema.columns
      WHERE table_name = '{table}') c USING (column_name)
CROSS JOIN (SELECT count(*) AS n FROM {table}) r"""


NULL_PROFILE_SQL = "\nUNION ALL".join(_null_profile_sql(t) for t in SOURCE_TABLES)

DUPLICATE_ROW_COUNT_SQL = "\nUNION ALL".join(
    f"""
SELECT '{t}' AS table_name, a.n AS rows, b.n AS distinct_rows, a.n - b.n AS repeated_rows
FROM (SELECT count(*) AS n FROM {t}) a, (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM {t})) b"""
    for t in SOURCE_TABLES
)

DUPLICATE_KEYS_SQL = """
SELECT 'shop_transactions' AS table_name, CAST(order_id AS VARCHAR) AS key_value, count(*) AS rows
FROM shop_transactions WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'transaction_increment', CAST(order_id AS VARCHAR), count(*)
FROM transaction_increment WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'hit_feed', hitid_high || ':' || hitid_low, count(*) FROM hit_feed
WHERE hitid_high IS NOT NULL AND hitid_low IS NOT NULL GROUP BY hitid_high, hitid_low HAVING count(*) > 1
UNION ALL
SELECT 'hit_feed_increment', hitid_high || ':' || hitid_low, count(*) FROM hit_feed_increment
WHERE hitid_high IS NOT NULL AND hitid_low IS NOT NULL GROUP BY hitid_high, hitid_low HAVING count(*) > 1
"""

CLICKSTREAM_QUALITY_REPORT_SQL = """
SELECT 'null_count' AS "check", column_name AS subject, CAST(n AS VARCHAR) AS value
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM hit_feed) ON COLUMNS(*) INTO NAME column_name VALUE n)
UNION ALL
SELECT 'type', column_name, """ + _DUCK_TYPE + """ FROM information_schema.columns WHERE table_name = 'hit_feed'
UNION ALL
SELECT 'duplicate_rows', '*', CAST((SELECT count(*) FROM hit_feed)
                                   - (SELECT count(*) FROM (SELECT DISTINCT * FROM hit_feed)) AS VARCHAR)
UNION ALL
SELECT DISTINCT 'distinct_value', 'campaign', campaign FROM hit_feed
UNION ALL SELECT DISTINCT 'distinct_value', 'currency', currency FROM hit_feed
UNION ALL SELECT DISTINCT 'distinct_value', 'os', os FROM hit_feed
UNION ALL SELECT DISTINCT 'distinct_value', 'pagename', pagename FROM hit_feed
UNION ALL
SELECT "check", subject, CAST(value AS VARCHAR) FROM (
    SELECT 'min' AS "check", 'cust_hit_time_gmt' AS subject, min(cust_hit_time_gmt) AS value FROM hit_feed
    UNION ALL SELECT 'max', 'cust_hit_time_gmt', max(cust_hit_time_gmt) FROM hit_feed
    UNION ALL SELECT 'min', 'first_hit_time_gmt', min(first_hit_time_gmt) FROM hit_feed
    UNION ALL SELECT 'max', 'first_hit_time_gmt', max(first_hit_time_gmt) FROM hit_feed
    UNION ALL SELECT 'min', 'hit_time_gmt', min(hit_time_gmt) FROM hit_feed
    UNION ALL SELECT 'max', 'hit_time_gmt', max(hit_time_gmt) FROM hit_feed
    UNION ALL SELECT 'min', 'visit_start_time_gmt', min(visit_start_time_gmt) FROM hit_feed
    UNION ALL SELECT 'max', 'visit_start_time_gmt', max(visit_start_time_gmt) FROM hit_feed)
"""

TRANSACTION_QUALITY_REPORT_SQL = """
SELECT 'missing_count' AS "check", column_name AS subject, CAST(n AS VARCHAR) AS value
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (total_purchase_usd))),
                      count(*) FILTER (WHERE total_purchase_usd IS NULL OR isnan(total_purchase_usd))
                          AS total_purchase_usd
               FROM shop_transactions)
      ON COLUMNS(*) INTO NAME column_name VALUE n)
UNION ALL
SELECT 'null_count', column_name, CAST(n AS VARCHAR)
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM shop_transactions) ON COLUMNS(*) INTO NAME column_name VALUE n)
UNION ALL
SELECT 'duplicate_key', CAST(order_id AS VARCHAR), CAST(count(*) AS VARCHAR)
FROM shop_transactions WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'negative_amount', CAST(order_id AS VARCHAR), CAST(total_purchase_usd AS VARCHAR)
FROM shop_transactions WHERE total_purchase_usd < 0 AND NOT isnan(total_purchase_usd)
"""

SCHEMA_DRIFT_SQL = """
WITH s AS (SELECT column_name, """ + _DUCK_TYPE + """ AS t FROM information_schema.columns WHERE table_name = 'hit_feed'),
     i AS (SELECT column_name, """ + _DUCK_TYPE + """ AS t FROM information_schema.columns
           WHERE table_name = 'hit_feed_increment'),
     sv AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM hit_feed) ON COLUMNS(*) INTO NAME column_name VALUE n),
     iv AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM hit_feed_increment) ON COLUMNS(*) INTO NAME column_name VALUE n)
SELECT coalesce(s.column_name, i.column_name) AS column_name,
       CASE WHEN s.t IS NULL THEN 'added' WHEN i.t IS NULL THEN 'removed' ELSE 'retyped' END AS change,
       s.t AS stored_type, i.t AS incoming_type, sv.n AS stored_values, iv.n AS incoming_values
FROM s FULL JOIN i ON s.column_name = i.column_name
LEFT JOIN sv ON sv.column_name = s.column_name
LEFT JOIN iv ON iv.column_name = i.column_name
WHERE s.t IS DISTINCT FROM i.t
"""

TRAFFIC_RECONCILIATION_SQL = """
WITH d AS (
    SELECT utc_date,
           count(DISTINCT visid_high || ':' || visid_low) AS unique_visitors,
           count(DISTINCT hitid_high || ':' || hitid_low) AS unique_hits
    FROM hit_feed GROUP BY utc_date),
c AS (SELECT DISTINCT utc_date, api_visitors, api_hits FROM traffic_controls)
SELECT d.utc_date, d.unique_visitors, c.api_visitors, c.api_visitors - d.unique_visitors AS visitor_difference,
       d.unique_hits, c.api_hits, c.api_hits - d.unique_hits AS hit_difference
FROM d LEFT JOIN c USING (utc_date)
"""

BASKET_CONSISTENCY_CHECK_SQL = """
SELECT order_id, transaction_type, utc_date, total_item_quantity AS reported_quantity,
       CAST(coalesce(len(items), 0) AS INTEGER) AS basket_units
FROM shop_transactions
WHERE total_item_quantity IS NULL OR total_item_quantity <> coalesce(len(items), 0)
"""

assert set(SCHEMAS) == set(SOURCE_TABLES)


def _snapshot_findings_sql(table: str, key: str) -> str:
    nulls = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, snapshot_date, 'null_count' AS \"check\", '{c}' AS subject, "
        f"count(*) - count({c}) AS value FROM {table} GROUP BY snapshot_date"
        for c in SCHEMAS[table].fieldNames()
    )
    return f"""
{nulls}
UNION ALL
SELECT '{table}', snapshot_date, 'repeated_rows', '*', count(*) - count(DISTINCT t) FROM {table} t GROUP BY snapshot_date
UNION ALL
SELECT '{table}', snapshot_date, 'key_conflict', {key}, count(DISTINCT t) AS n FROM {table} t
GROUP BY snapshot_date, {key} HAVING n > 1
"""


DIMENSION_QUALITY_REPORT_SQL = " UNION ALL ".join(_snapshot_findings_sql(t, k) for t, k in quality.SNAPSHOT_KEYS.items())


def _redelivery_sql(first: str, later: str, keys: list[str], column: str) -> str:
    value = "try_cast(trim(l.hit_time_gmt) AS BIGINT)" if column == "hit_time_gmt" else f"l.{column}"
    same_key = " AND ".join(f"f.{k} IS NOT DISTINCT FROM l.{k}" for k in keys)
    shared = f"SELECT DISTINCT {', '.join(f'l.{k}' for k in keys)} FROM {later} l WHERE EXISTS (SELECT 1 FROM {first} f WHERE {same_key})"
    changed = f"{shared} AND NOT EXISTS (SELECT 1 FROM {first} f WHERE {same_key} AND f.{column} IS NOT DISTINCT FROM {value})"
    return (
        f"SELECT '{first}' AS table_name, '{column}' AS column_name, "
        f"(SELECT count(*) FROM ({shared})) AS shared_keys, (SELECT count(*) FROM ({changed})) AS changed_keys"
    )


REDELIVERY_COMPARISON_SQL = " UNION ALL ".join(
    _redelivery_sql(first, later, keys, column)
    for first, later, keys in REDELIVERIES
    for column in SCHEMAS[first].fieldNames()
    if column in SCHEMAS[later].fieldNames() and column not in keys
)
