"""Monthly net units of all products, kept in gold and brought up to date month by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import sales
from tidemark.plans import bronze
from tidemark.plans.ingest import DEFAULT_AS_OF
from tidemark.plans.sales import MONTHLY_NET_UNITS_SQL
from tidemark.session import materialize
from tidemark.sources.layers import Lake, clear_days, read_table, write_days
from tidemark.sources.tables import read_export

UNITS_TABLE = "monthly_net_units"
MONTH = "month_start"
KEY = ("product_id", "transaction_year", "transaction_month")
MONTHLY_UNITS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("transaction_year", T.IntegerType()),
        T.StructField("transaction_month", T.IntegerType()),
        T.StructField("total_items_sold", T.LongType()),
        T.StructField(MONTH, T.DateType()),
    ]
)


def stored_units(spark: SparkSession, lake: Lake) -> DataFrame:
    """The monthly net units that gold holds, partitioned by month."""
    return read_table(spark, lake.gold(UNITS_TABLE), MONTHLY_UNITS)


def refresh_monthly_units(lake: Lake, transactions: DataFrame, lo: str | dt.date, hi: str | dt.date) -> DataFrame:
    """Make gold equal the monthly net units of ``transactions`` over ``[lo, hi]``; return what changed.

    A new return can change a month long past, so all months are computed
    and compared, but only those in which a figure differs are rewritten.
    Each changed figure is returned with its old and new total, NULL where
    gold had or has no row. If a run is stopped while it replaces months, the
    next one replaces and reports those that were left.
    """
    spark = transactions.sparkSession
    fresh = sales.monthly_net_units(sales.ledger_entries(sales.sale_units(transactions, lo, hi)))
    fresh = materialize(fresh.withColumn(MONTH, F.make_date("transaction_year", "transaction_month", F.lit(1))))
    before = stored_units(spark, lake).withColumnRenamed("total_items_sold", "old_items_sold")
    after = fresh.withColumnRenamed("total_items_sold", "new_items_sold")
    # Grouping, unlike a join, also brings together the rows of a NULL product.
    both = before.unionByName(after, allowMissingColumns=True).groupBy(*KEY, MONTH).agg(
        F.max("old_items_sold").alias("old_items_sold"), F.max("new_items_sold").alias("new_items_sold")
    )
    changes = materialize(both.where(~F.col("old_items_sold").eqNullSafe(F.col("new_items_sold"))))
    months = {r[MONTH].isoformat() for r in changes.select(MONTH).distinct().collect()}
    if months:
        rewritten = fresh.where(F.col(MONTH).isin(*months))
        write_days(rewritten, lake.gold(UNITS_TABLE), day_col=MONTH, sort_cols=("product_id",))
        left = {r[MONTH].isoformat() for r in rewritten.select(MONTH).distinct().collect()}
        clear_days(fresh, lake.gold(UNITS_TABLE), sorted(months - left), day_col=MONTH)
    return changes.drop(MONTH)


def gold_units_refresh(
    spark: SparkSession,
    source_dir: str,
    lo: str = sales.DEFAULT_LO,
    as_of: str = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Promote new transactions, bring the stored monthly units up to date, and return every changed figure."""
    lake = bronze.seeded_lake(spark, "gold-units", source_dir, (bronze.TRANSACTIONS_TABLE,), root)
    hi = dt.date.fromisoformat(str(as_of)) - dt.timedelta(days=1)

    def refresh() -> DataFrame:
        return refresh_monthly_units(lake, bronze.bronze_transactions(spark, lake), lo, hi)

    bronze.seed_once(spark, lake, UNITS_TABLE, refresh)
    bronze.promote_transactions(lake, read_export(spark, source_dir, "transaction_increment"), as_of)
    return refresh()


def _units_sql(transactions: str) -> str:
    """Monthly net units of the given rows over the default window of this job."""
    return MONTHLY_NET_UNITS_SQL.replace("DATE '2023-03-31'", "DATE '2023-07-14'").replace("shop_transactions", transactions)


# Reference SQL (DuckDB): the monthly units before and after the promotion, compared.
GOLD_UNITS_REFRESH_SQL = f"""
SELECT coalesce(o.product_id, n.product_id) AS product_id,
       coalesce(o.transaction_year, n.transaction_year) AS transaction_year,
       coalesce(o.transaction_month, n.transaction_month) AS transaction_month,
       o.total_items_sold AS old_items_sold, n.total_items_sold AS new_items_sold
FROM ({_units_sql("shop_transactions")}) o
FULL JOIN ({_units_sql(f"({bronze.TRANSACTIONS_BRONZE_PROMOTION_SQL})")}) n
  ON o.product_id IS NOT DISTINCT FROM n.product_id
 AND o.transaction_year = n.transaction_year AND o.transaction_month = n.transaction_month
WHERE o.total_items_sold IS DISTINCT FROM n.total_items_sold
"""
