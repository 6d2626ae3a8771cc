"""Incremental loading: high-water marks, stage landings, dimension snapshots
and checkpointed yearly backfills.

Writers take a :class:`~tidemark.sources.layers.Lake` and DataFrames of the
exports; the ``(spark, source_dir)`` jobs build a fresh lake under the
session's checkpoint folder and return what the run stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.batches import yearly_batch_list, yearly_load_batches as batch_manifest
from tidemark.operators import quality
from tidemark.operators.merge import high_water_mark as latest_day
from tidemark.sources.layers import Lake, job_lake, read_table, write_days
from tidemark.sources.tables import PRODUCT_CATALOG, SHOPPERS, TRANSACTIONS, read_source

DEFAULT_AS_OF = "2023-07-15"
BACKFILL_START = "2019-07-01"
BACKFILL_END = "2023-06-30"
BATCH_END = "2023-07-14"

DIMENSIONS = {"shoppers": SHOPPERS, "product_catalog": PRODUCT_CATALOG}


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _day(value: dt.date) -> F.Column:
    return F.lit(value.isoformat()).cast("date")


def high_water_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest business day of each fact table: where the next incremental load starts."""
    def mark(table: str) -> DataFrame:
        return read_source(spark, source_dir, table).agg(
            F.lit(table).alias("table_name"), F.max("utc_date").alias("last_date")
        )

    return mark("shop_transactions").unionByName(mark("hit_feed"))


def yearly_load_batches(
    spark: SparkSession, source_dir: str, start: str = BACKFILL_START, end: str = BATCH_END
) -> DataFrame:
    """Calendar-year batches of a load range with the transaction rows each carries."""
    return batch_manifest(read_source(spark, source_dir, "shop_transactions"), start, end)


def land_increment(
    lake: Lake, table: str, bronze: DataFrame, export: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF
) -> tuple[dt.date | None, dt.date]:
    """Land export rows dated from bronze's high-water mark to the day before ``as_of`` in stage.

    The range is written one calendar-year batch at a time; each batch
    replaces only its own days, so a rerun lands the same rows once. With an
    empty bronze the whole export is landed. Returns the landed range.
    """
    mark = latest_day(bronze)
    hi = _date(as_of) - dt.timedelta(days=1)
    if mark is None:
        first = latest_day(export.select(F.min("utc_date").alias("utc_date")))
        if first is None:
            return None, hi
        lo = first
        hi = max(hi, latest_day(export))
    else:
        lo = mark
    for _, first_day, last_day in yearly_batch_list(lo, hi):
        batch = export.where(F.col("utc_date").between(_day(first_day), _day(last_day)))
        write_days(batch, lake.stage(table), sort_cols=("order_id",) if "order_id" in export.columns else ())
    return lo, hi


def stage_increment_load(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Land the transaction export's new days in stage and return the landed rows."""
    lake = job_lake(spark, "stage-increment", root)
    bronze = read_source(spark, source_dir, "shop_transactions")
    export = read_source(spark, source_dir, "transaction_increment")
    lo, hi = land_increment(lake, "transactions", bronze, export, as_of)
    staged = read_table(spark, lake.stage("transactions"), TRANSACTIONS)
    if lo is None or lo > hi:
        return staged.where(F.lit(False))
    return staged.where(F.col("utc_date").between(_day(lo), _day(hi)))


def land_dimensions(
    lake: Lake, dimensions: dict[str, DataFrame], as_of: str | dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Land snapshots taken in the two days before ``as_of``; return rows landed per table and day.

    Each dimension is partitioned by ``snapshot_date`` and only landed days
    are replaced, so older snapshots already stored survive. What the quality
    checks find in the snapshots is stored before any of them is landed; it
    never holds them back.
    """
    spark = next(iter(dimensions.values())).sparkSession
    day = _date(as_of)
    lo, hi = day - dt.timedelta(days=2), day - dt.timedelta(days=1)
    window = F.col("snapshot_date").between(_day(lo), _day(hi))
    for name, df in dimensions.items():
        found = quality.snapshot_findings(df.where(window), name, quality.SNAPSHOT_KEYS[name])
        found.write.mode("overwrite").parquet(lake.findings(f"{name}/quality"))
    counts = []
    for name, df in dimensions.items():
        write_days(df.where(window), lake.bronze(name), day_col="snapshot_date", sort_cols=(quality.SNAPSHOT_KEYS[name],))
        stored = read_table(spark, lake.bronze(name), DIMENSIONS[name])
        counts.append(
            stored.where(window)
            .groupBy("snapshot_date")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "snapshot_date", "rows")
        )
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


def dimension_snapshot_load(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Land the latest user and product snapshots and count the rows landed."""
    lake = job_lake(spark, "dimension-load", root)
    dims = {name: read_source(spark, source_dir, name) for name in DIMENSIONS}
    return land_dimensions(lake, dims, as_of)


BACKFILL_LOG = "_backfill_batches"


def backfill(
    lake: Lake, table: str, source: DataFrame, start: str | dt.date, end: str | dt.date
) -> DataFrame:
    """Load ``[start, end]`` into bronze one calendar-year batch at a time.

    Each finished batch is recorded with its first and last day in a log table
    next to bronze. A rerun skips batches whose days are all recorded, and
    loads a year again when its range has grown. A batch stopped half-way is
    simply written again (it replaces only its own days). Returns the rows
    loaded per year, with a running total.
    """
    spark = source.sparkSession
    target = lake.bronze(table)
    log_path = lake.bronze(f"{BACKFILL_LOG}/{table}")
    log_schema = _schema(spark, "batch_year int, first_day date, last_day date, rows_loaded bigint")
    log = read_table(spark, log_path, log_schema)
    days = log.groupBy("batch_year").agg(F.min("first_day").alias("first"), F.max("last_day").alias("last"))
    done = {r["batch_year"]: (r["first"], r["last"]) for r in days.collect()}
    for year, first_day, last_day in yearly_batch_list(start, end):
        known = done.get(year, (first_day, last_day))
        first_day, last_day = min(first_day, known[0]), max(last_day, known[1])
        if done.get(year) == (first_day, last_day):
            continue
        batch = source.where(F.col("utc_date").between(_day(first_day), _day(last_day)))
        rows_loaded = batch.count()
        write_days(batch, target, sort_cols=("order_id",))
        entry = spark.createDataFrame([(year, first_day, last_day, rows_loaded)], log_schema)
        entry.coalesce(1).write.mode("append").parquet(log_path)
    # A later entry of a year covers at least the days of the earlier ones.
    widest = F.max_by("rows_loaded", F.datediff("last_day", "first_day"))
    loaded = read_table(spark, log_path, log_schema).groupBy("batch_year").agg(widest.alias("rows_loaded"))
    total = F.sum("rows_loaded").over(Window.orderBy("batch_year"))
    return loaded.withColumn("cumulative_rows", total)


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def yearly_batch_backfill(
    spark: SparkSession, source_dir: str, start: str = BACKFILL_START, end: str = BACKFILL_END, root: str | None = None
) -> DataFrame:
    """Backfill bronze transactions by calendar year, resumable at the next unfinished batch."""
    lake = job_lake(spark, "backfill", root)
    return backfill(lake, "transactions", read_source(spark, source_dir, "shop_transactions"), start, end)


# Reference SQL (DuckDB, over views named after the source tables), with the
# default parameters.
HIGH_WATER_MARK_SQL = """
SELECT 'shop_transactions' AS table_name, max(utc_date) AS last_date FROM shop_transactions
UNION ALL SELECT 'hit_feed', max(utc_date) FROM hit_feed
"""

YEARLY_LOAD_BATCHES_SQL = """
WITH b AS (
    SELECT CAST(y AS INTEGER) AS batch_year,
           greatest(DATE '2019-07-01', make_date(CAST(y AS INTEGER), 1, 1)) AS first_day,
           least(DATE '2023-07-14', make_date(CAST(y AS INTEGER), 12, 31)) AS last_day
    FROM range(2019, 2024) r(y))
SELECT batch_year, first_day, last_day, strftime(first_day, '%m-%d-%Y') AS first_label,
       strftime(last_day, '%m-%d-%Y') AS last_label,
       (SELECT count(*) FROM shop_transactions t WHERE t.utc_date BETWEEN b.first_day AND b.last_day) AS rows
FROM b
"""

STAGE_INCREMENT_LOAD_SQL = """
SELECT * FROM transaction_increment
WHERE utc_date BETWEEN (SELECT max(utc_date) FROM shop_transactions) AND DATE '2023-07-14'
"""

DIMENSION_SNAPSHOT_LOAD_SQL = """
SELECT 'shoppers' AS table_name, snapshot_date, count(*) AS rows FROM shoppers
WHERE snapshot_date BETWEEN DATE '2023-07-13' AND DATE '2023-07-14' GROUP BY snapshot_date
UNION ALL
SELECT 'product_catalog', snapshot_date, count(*) FROM product_catalog
WHERE snapshot_date BETWEEN DATE '2023-07-13' AND DATE '2023-07-14' GROUP BY snapshot_date
"""

YEARLY_BATCH_BACKFILL_SQL = """
WITH c AS (SELECT CAST(year(utc_date) AS INTEGER) AS batch_year, count(*) AS rows_loaded FROM shop_transactions
           WHERE utc_date BETWEEN DATE '2019-07-01' AND DATE '2023-06-30' GROUP BY ALL),
y AS (SELECT CAST(y AS INTEGER) AS batch_year FROM range(2019, 2024) r(y))
SELECT y.batch_year, coalesce(c.rows_loaded, 0) AS rows_loaded,
       CAST(sum(coalesce(c.rows_loaded, 0)) OVER (ORDER BY y.batch_year) AS BIGINT) AS cumulative_rows
FROM y LEFT JOIN c USING (batch_year)
"""
