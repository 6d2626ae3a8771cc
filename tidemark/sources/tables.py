"""Declared schemas of the shop's source tables and readers for them.

Each export lands as Parquet, either as one file per table in a source folder
(``<dir>/<table>.parquet``) or as a layer table partitioned by day
(``<layer>/<table>/utc_date=...``). Readers pass the declared schema so that
partitions written before a schema change read with NULL in added columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HIT_FEED = T.StructType(
    [
        T.StructField("hitid_high", T.LongType()),
        T.StructField("hitid_low", T.LongType()),
        T.StructField("visid_high", T.LongType()),
        T.StructField("visid_low", T.LongType()),
        T.StructField("visit_num", T.IntegerType()),
        T.StructField("hit_time_gmt", T.LongType()),
        T.StructField("cust_hit_time_gmt", T.LongType()),
        T.StructField("first_hit_time_gmt", T.LongType()),
        T.StructField("visit_start_time_gmt", T.LongType()),
        T.StructField("pagename", T.StringType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("utc_date", T.DateType()),
    ]
)

# The later clickstream export: currency dropped, browser added, hit time as text.
HIT_FEED_INCREMENT = T.StructType(
    [
        T.StructField("hitid_high", T.LongType()),
        T.StructField("hitid_low", T.LongType()),
        T.StructField("visid_high", T.LongType()),
        T.StructField("visid_low", T.LongType()),
        T.StructField("visit_num", T.IntegerType()),
        T.StructField("hit_time_gmt", T.StringType()),
        T.StructField("cust_hit_time_gmt", T.LongType()),
        T.StructField("first_hit_time_gmt", T.LongType()),
        T.StructField("visit_start_time_gmt", T.LongType()),
        T.StructField("pagename", T.StringType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("browser", T.StringType()),
        T.StructField("utc_date", T.DateType()),
    ]
)

# Bronze hits: the stored schema plus every column the exports have added.
BRONZE_HITS = T.StructType(
    [f for f in HIT_FEED.fields if f.name != "utc_date"]
    + [T.StructField("browser", T.StringType()), T.StructField("utc_date", T.DateType())]
)

TRANSACTIONS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("total_item_quantity", T.LongType()),
        T.StructField("total_purchase_usd", T.DoubleType()),
        T.StructField("transaction_timestamp", T.StringType()),
        T.StructField("utc_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SILVER_TRANSACTIONS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("total_item_quantity", T.LongType()),
        T.StructField("total_purchase_usd", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("utc_date", T.DateType()),
        T.StructField("last_modified", T.StringType()),
    ]
)

SHOPPERS = T.StructType(
    [
        T.StructField("email", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)

PRODUCT_CATALOG = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)

PRODUCT_NAMES = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
    ]
)

TRAFFIC_CONTROLS = T.StructType(
    [
        T.StructField("utc_date", T.DateType()),
        T.StructField("api_visitors", T.LongType()),
        T.StructField("api_hits", T.LongType()),
    ]
)

SALES_REPORT = T.StructType(
    [
        T.StructField("transaction_year", T.IntegerType()),
        T.StructField("transaction_month", T.IntegerType()),
        T.StructField("total_items_sold", T.LongType()),
        T.StructField("total_sale", T.DoubleType()),
        T.StructField("percentage_difference", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "hit_feed": HIT_FEED,
    "hit_feed_increment": HIT_FEED_INCREMENT,
    "shop_transactions": TRANSACTIONS,
    "transaction_increment": TRANSACTIONS,
    "shoppers": SHOPPERS,
    "product_catalog": PRODUCT_CATALOG,
    "product_names": PRODUCT_NAMES,
    "traffic_controls": TRAFFIC_CONTROLS,
}

SOURCE_TABLES = tuple(SCHEMAS)


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one exported table, ``<source_dir>/<table>.parquet``, with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def read_export(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one exported table with the columns and types its file has, declared or not."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def read_sources(spark: SparkSession, source_dir: str, *tables: str) -> list[DataFrame]:
    return [read_source(spark, source_dir, t) for t in tables]
