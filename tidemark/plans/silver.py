"""Silver transactions: typed rows rebuilt from bronze, partitioned by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.customers import customer_master
from tidemark.operators.merge import silver_transactions
from tidemark.plans.ingest import DEFAULT_AS_OF
from tidemark.sources.layers import Lake, job_lake, read_table, write_days
from tidemark.sources.tables import SILVER_TRANSACTIONS, read_source

SILVER_TABLE = "transactions"


def refresh_silver(lake: Lake, bronze: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF, mode: str = "overwrite") -> DataFrame:
    """Write typed silver transactions from bronze and return the stored silver table.

    ``mode="overwrite"`` rebuilds the whole table, ``mode="append"`` adds the
    rows. Files are sorted by ``order_id`` within each day. Unreadable
    timestamps become NULL; any other error propagates.
    """
    spark = bronze.sparkSession
    rows = silver_transactions(bronze, F.lit(str(as_of)).cast("date"))
    write_days(rows, lake.silver(SILVER_TABLE), sort_cols=("order_id",), mode=mode, replace="all")
    return read_table(spark, lake.silver(SILVER_TABLE), SILVER_TRANSACTIONS)


def silver_transactions_refresh(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Rebuild silver transactions from the exported transactions taken as bronze."""
    lake = job_lake(spark, "silver-refresh", root)
    return refresh_silver(lake, read_source(spark, source_dir, "shop_transactions"), as_of)


def refresh_customer_master(lake: Lake, shoppers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Replace the customer records in silver by those of the given rows and return them as stored."""
    records = customer_master(shoppers, transactions)
    records.write.mode("overwrite").parquet(lake.silver("customers"))
    return read_table(shoppers.sparkSession, lake.silver("customers"), records.schema)


def customer_master_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store one clean record per customer, from all shopper snapshots and transactions."""
    lake = job_lake(spark, "customer-master", root)
    return refresh_customer_master(
        lake, read_source(spark, source_dir, "shoppers"), read_source(spark, source_dir, "shop_transactions")
    )


CUSTOMER_MASTER_REFRESH_SQL = """
WITH s AS (SELECT lower(trim(email, ' ')) AS person, * FROM shoppers WHERE trim(email, ' ') <> ''),
t AS (SELECT lower(trim(email, ' ')) AS person, * FROM shop_transactions WHERE trim(email, ' ') <> ''),
names AS (SELECT person, count(DISTINCT email) AS spellings
          FROM (SELECT person, email FROM s UNION ALL SELECT person, email FROM t) GROUP BY person),
newest AS (SELECT person, max(snapshot_date) AS snapshot_date FROM s GROUP BY person),
held AS (SELECT person, min(full_name) AS full_name, min(country) AS country, min(segment) AS segment,
                min(signup_date) AS signup_date
         FROM s JOIN newest USING (person, snapshot_date) GROUP BY person),
bought AS (SELECT person, count(DISTINCT order_id) AS orders, min(utc_date) AS first_day, max(utc_date) AS last_day
           FROM t WHERE transaction_type = 'purchase' GROUP BY person)
SELECT person AS email, spellings, full_name, country, segment, signup_date,
       coalesce(orders, 0) AS purchase_orders, first_day, last_day
FROM names LEFT JOIN held USING (person) LEFT JOIN bought USING (person)
"""

SILVER_TRANSACTIONS_REFRESH_SQL = """
SELECT order_id, email, transaction_type, items, total_item_quantity, total_purchase_usd,
       CASE WHEN regexp_matches(transaction_timestamp,
                 '^\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}(:?\\d{2})?)?$')
            THEN CAST(try_cast(transaction_timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END
           AS timestamp,
       utc_date, '2023-07-15' AS last_modified
FROM shop_transactions
"""
