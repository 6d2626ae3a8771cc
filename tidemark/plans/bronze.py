"""Bronze promotion and merges of later exports.

Each promotion starts from the table's own high-water mark, stores its
quality findings before touching bronze, and rewrites only the days it
promotes. The new contents of those days are stored and logged before they
replace anything (see ``promotions``), so a run stopped anywhere is made good
by the next one, and running again with the same inputs leaves bronze as it is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import merge, quality, reconcile
from tidemark.plans import promotions
from tidemark.plans.ingest import DEFAULT_AS_OF, DIMENSIONS, land_dimensions
from tidemark.session import materialize
from tidemark.sources.layers import Lake, clear_days, job_lake, path_exists, read_table, write_days
from tidemark.sources.tables import BRONZE_HITS, HIT_FEED, TRANSACTIONS, read_export, read_source

HITS = "hit_feed"
TRANSACTIONS_TABLE = "shop_transactions"


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _day(value: dt.date) -> F.Column:
    return F.lit(value.isoformat()).cast("date")


def _promotion_window(first_day: str, as_of: dt.date) -> F.Column:
    return F.col("utc_date").between(F.lit(first_day).cast("date"), _day(as_of - dt.timedelta(days=1)))


def _store_findings(lake: Lake, name: str, findings: DataFrame) -> None:
    findings.write.mode("overwrite").parquet(lake.findings(name))


def bronze_hits(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_table(spark, lake.bronze(HITS), promotions.held_schema(spark, lake, HITS, BRONZE_HITS))


def bronze_transactions(spark: SparkSession, lake: Lake) -> DataFrame:
    schema = promotions.held_schema(spark, lake, TRANSACTIONS_TABLE, TRANSACTIONS)
    return read_table(spark, lake.bronze(TRANSACTIONS_TABLE), schema)


def promote_hits(
    lake: Lake, export: DataFrame, controls: DataFrame | None = None, as_of: str | dt.date = DEFAULT_AS_OF
) -> list[dt.date]:
    """Promote staged clickstream rows into bronze hits; return the days written.

    Export rows from bronze's mark to the day before ``as_of`` are aligned
    to the bronze schema, reduced to one row per hit id, and added unless
    their id is already stored. Columns new in the export are added to
    bronze. The promoted days are rewritten with their stored rows plus the
    new ones.
    """
    spark, as_of = export.sparkSession, _date(as_of)
    log = promotions.finish_interrupted(spark, lake, HITS, tuple(merge.HIT_ID))
    bronze = bronze_hits(spark, lake)
    first_day = promotions.first_day(log, bronze, as_of)
    window = _promotion_window(first_day, as_of)
    staged = export.where(window)
    known = bronze if promotions.is_promoted(spark, lake, HITS) else bronze.select(*HIT_FEED.fieldNames())
    _store_findings(lake, "hit_feed/schema_drift", quality.schema_drift(known, export))
    _store_findings(lake, "hit_feed/quality", quality.clickstream_quality_report(staged, None))
    if controls is not None:
        _store_findings(lake, "hit_feed/reconciliation", reconcile.traffic_reconciliation(staged, controls))
    schema = merge.with_added_columns(bronze.schema, export.schema)
    stored = merge.align_to(bronze.where(window), schema)
    new = merge.hits_not_in(merge.first_copy_per_hit(merge.align_to(staged, schema)), stored)
    content = merge.first_copy_per_hit(stored).unionByName(new)
    return promotions.replace_days(lake, HITS, content, as_of, first_day, tuple(merge.HIT_ID))


def promote_transactions(lake: Lake, export: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> list[dt.date]:
    """Promote staged transactions into bronze; return the days written.

    Days from the mark to the day before ``as_of`` become the distinct whole
    rows among their stored and exported rows; earlier days keep their rows
    exactly, repeats included. Columns new in the export are added to bronze.
    """
    spark, as_of = export.sparkSession, _date(as_of)
    log = promotions.finish_interrupted(spark, lake, TRANSACTIONS_TABLE, ("order_id",))
    bronze = bronze_transactions(spark, lake)
    first_day = promotions.first_day(log, bronze, as_of)
    window = _promotion_window(first_day, as_of)
    staged = export.where(window)
    _store_findings(lake, "transactions/quality", quality.transaction_quality_report(staged))
    _store_findings(lake, "transactions/schema_drift", quality.schema_drift(bronze, export))
    schema = merge.with_added_columns(bronze.schema, export.schema)
    content = merge.align_to(bronze.where(window), schema).unionByName(merge.align_to(staged, schema)).distinct()
    return promotions.replace_days(lake, TRANSACTIONS_TABLE, content, as_of, first_day, ("order_id",))


def seed_bronze_transactions(lake: Lake, rows: DataFrame) -> None:
    """First full load of bronze transactions: the export's rows exactly, repeats included."""
    write_days(merge.align_to(rows, TRANSACTIONS), lake.bronze(TRANSACTIONS_TABLE), sort_cols=("order_id",))


def seed_bronze_hits(lake: Lake, rows: DataFrame) -> None:
    """First full load of bronze hits: a promotion into an empty bronze (one row per hit id)."""
    content = merge.first_copy_per_hit(merge.align_hits(rows))
    write_days(content, lake.bronze(HITS), sort_cols=tuple(merge.HIT_ID))


def seed_bronze_dimension(lake: Lake, rows: DataFrame, name: str) -> None:
    """First full load of a dimension: every snapshot, partitioned by ``snapshot_date``."""
    write_days(rows, lake.bronze(name), day_col="snapshot_date", sort_cols=(quality.SNAPSHOT_KEYS[name],))


#: First loads of the fact tables; dimensions share one.
SEEDS = {HITS: seed_bronze_hits, TRANSACTIONS_TABLE: seed_bronze_transactions}


def seed_once(spark: SparkSession, lake: Lake, table: str, seed: Callable[[], None]) -> None:
    """Run a first load unless an earlier run finished it; a load stopped half-way is done again."""
    finished = lake.bronze(f"_first_loads/{table}")
    if not path_exists(spark, finished):
        seed()
        spark.createDataFrame([(table,)], "table_name string").coalesce(1).write.parquet(finished)


def seeded_lake(
    spark: SparkSession,
    label: str,
    source_dir: str,
    tables: tuple[str, ...] = (HITS, TRANSACTIONS_TABLE, *DIMENSIONS),
    root: str | None = None,
) -> Lake:
    """The lake at ``root``, or a new one, whose bronze holds at least a first full load of the given exported tables.

    Tables of a lasting lake are loaded by the first run only; later runs go on from what it holds.
    """
    lake = job_lake(spark, label, root)
    for table in tables:
        seed = SEEDS.get(table, partial(seed_bronze_dimension, name=table))
        seed_once(spark, lake, table, lambda: seed(lake, rows=read_source(spark, source_dir, table)))
    return lake


def clickstream_bronze_promotion(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Check the clickstream export and promote it into bronze; return bronze afterwards."""
    lake = seeded_lake(spark, "clickstream-promotion", source_dir, (HITS,), root)
    promote_hits(
        lake,
        read_export(spark, source_dir, "hit_feed_increment"),
        read_source(spark, source_dir, "traffic_controls"),
        as_of,
    )
    return bronze_hits(spark, lake)


def transactions_bronze_promotion(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Check the transaction export and promote its new days into bronze; return bronze afterwards."""
    lake = seeded_lake(spark, "transactions-promotion", source_dir, (TRANSACTIONS_TABLE,), root)
    promote_transactions(lake, read_export(spark, source_dir, "transaction_increment"), as_of)
    return bronze_transactions(spark, lake)


def refresh_bronze(lake: Lake, exports: dict[str, DataFrame], as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Promote both fact exports (each from its own mark) and land the dimensions.

    Returns the rows bronze holds afterwards for every day the run wrote.
    """
    spark = exports["hit_feed_increment"].sparkSession
    hit_days = promote_hits(lake, exports["hit_feed_increment"], exports.get("traffic_controls"), as_of)
    tx_days = promote_transactions(lake, exports["transaction_increment"], as_of)
    dims = land_dimensions(lake, {name: exports[name] for name in DIMENSIONS}, as_of)

    def held(df: DataFrame, table: str, days: list[dt.date]) -> DataFrame:
        wanted = [d.isoformat() for d in days]
        return (
            df.where(F.col("utc_date").isin(*wanted))
            .groupBy(F.col("utc_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "day", "rows")
        )

    facts = held(bronze_hits(spark, lake), HITS, hit_days).unionByName(
        held(bronze_transactions(spark, lake), TRANSACTIONS_TABLE, tx_days)
    )
    dimension_days = dims.select("table_name", F.col("snapshot_date").alias("day"), "rows")
    return facts.unionByName(dimension_days)


def exports(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    facts = {n: read_export(spark, source_dir, n) for n in ("hit_feed_increment", "transaction_increment")}
    return facts | {n: read_source(spark, source_dir, n) for n in ("traffic_controls", *DIMENSIONS)}


def bronze_refresh(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Refresh all four bronze tables and report the rows held per table and written day."""
    lake = seeded_lake(spark, "bronze-refresh", source_dir, root=root)
    return refresh_bronze(lake, exports(spark, source_dir), as_of)


def merge_hits(lake: Lake, export: DataFrame) -> list[dt.date]:
    """Merge every export hit, whatever its day, into bronze; a stored hit wins over an exported one.

    Columns new in the export are added to bronze. Days without new hits stay untouched.
    """
    spark = export.sparkSession
    promotions.finish_interrupted(spark, lake, HITS, tuple(merge.HIT_ID))
    bronze = bronze_hits(spark, lake)
    schema = merge.with_added_columns(bronze.schema, export.schema)
    new = materialize(merge.hits_not_in(merge.first_copy_per_hit(merge.align_to(export, schema)), bronze))
    days = [r["utc_date"].isoformat() for r in new.select("utc_date").distinct().collect()]
    if not days:
        return []
    touched = merge.align_to(bronze.where(F.col("utc_date").isin(*days)), schema)
    return promotions.replace_days(lake, HITS, touched.unionByName(new), None, min(days), tuple(merge.HIT_ID))


def clickstream_increment_merge(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Merge the drifted clickstream export into stored hits for all days."""
    lake = seeded_lake(spark, "clickstream-merge", source_dir, (HITS,), root)
    merge_hits(lake, read_export(spark, source_dir, "hit_feed_increment"))
    return bronze_hits(spark, lake)


def upsert_transactions(lake: Lake, export: DataFrame) -> list[dt.date]:
    """Merge a transaction export into the store: restatements replace, late rows add, repeats collapse.

    Only days holding an exported row or a stored row of an exported key are
    rewritten. A restated order that moved to another day leaves its old one,
    even if nothing else is left there.
    """
    spark = export.sparkSession
    promotions.finish_interrupted(spark, lake, TRANSACTIONS_TABLE, ("order_id",))
    stored = bronze_transactions(spark, lake)
    schema = merge.with_added_columns(stored.schema, export.schema)
    stored, export = merge.align_to(stored, schema), merge.align_to(export, schema)
    keys = export.select(*merge.TRANSACTION_KEY).distinct()
    replaced = stored.join(keys, [stored.order_id == keys.order_id,
                                  stored.transaction_type.eqNullSafe(keys.transaction_type)], "left_semi")
    touched_days = replaced.select("utc_date").unionByName(export.select("utc_date")).distinct()
    days = [r["utc_date"].isoformat() for r in touched_days.collect()]
    if not days:
        return []
    content = merge.upsert_winners(stored.where(F.col("utc_date").isin(*days)), export)
    written = promotions.replace_days(lake, TRANSACTIONS_TABLE, content, None, min(days), ("order_id",))
    left = {day.isoformat() for day in written}
    clear_days(stored, lake.bronze(TRANSACTIONS_TABLE), [d for d in days if d not in left])
    return [dt.date.fromisoformat(d) for d in days]


def seed_transaction_store(lake: Lake, transactions: DataFrame) -> None:
    """First load of a keyed transaction store: one row per key, the latest load winning."""
    empty = transactions.where(F.lit(False))
    write_days(merge.upsert_winners(merge.align_to(transactions, TRANSACTIONS), empty),
               lake.bronze(TRANSACTIONS_TABLE), sort_cols=("order_id",))


def transactions_upsert(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Merge the later transaction export into the stored transactions, one row per key."""
    lake = job_lake(spark, "transactions-upsert", root)
    stored = read_source(spark, source_dir, TRANSACTIONS_TABLE)
    seed_once(spark, lake, TRANSACTIONS_TABLE, lambda: seed_transaction_store(lake, stored))
    upsert_transactions(lake, read_export(spark, source_dir, "transaction_increment"))
    return bronze_transactions(spark, lake)


def quarantine_transactions(lake: Lake, transactions: DataFrame) -> DataFrame:
    """Validate every row; write valid rows onward and failing rows, with their reason, aside.

    Both outputs are replaced on every run. Returns the reasons of all rows,
    read back from the two stored outputs.
    """
    spark = transactions.sparkSession
    checked = transactions.withColumn("reason", quality.quarantine_reason())
    valid_path, bad_path = lake.silver("validated_transactions"), lake.silver("quarantined_transactions")
    write_days(checked.where(F.col("reason").isNull()).drop("reason"), valid_path, sort_cols=("order_id",),
               replace="all")
    write_days(checked.where(F.col("reason").isNotNull()), bad_path, sort_cols=("order_id",), replace="all")
    cols = ["order_id", "transaction_type", "utc_date", "loaded_at"]
    valid = read_table(spark, valid_path, TRANSACTIONS).select(*cols, F.lit(None).cast("string").alias("reason"))
    bad_schema = T.StructType(TRANSACTIONS.fields + [T.StructField("reason", T.StringType())])
    bad = read_table(spark, bad_path, bad_schema).select(*cols, "reason")
    return valid.unionByName(bad)


def transaction_quarantine(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Validate every transaction row and set bad rows aside with their first failing check."""
    lake = job_lake(spark, "quarantine", root)
    return quarantine_transactions(lake, read_source(spark, source_dir, TRANSACTIONS_TABLE))


# Reference SQL (DuckDB, over views named after the source tables), with the
# default as_of of 2023-07-15.
_HIT_COLUMNS = """hitid_high, hitid_low, visid_high, visid_low, visit_num, {hit_time} AS hit_time_gmt,
    cust_hit_time_gmt, first_hit_time_gmt, visit_start_time_gmt, pagename, page_url, campaign,
    {currency} AS currency, os, ip, {browser} AS browser, utc_date"""

_STORED_HITS = "SELECT DISTINCT " + _HIT_COLUMNS.format(
    hit_time="hit_time_gmt", currency="currency", browser="CAST(NULL AS VARCHAR)"
) + " FROM hit_feed"

_EXPORT_HITS = "SELECT DISTINCT " + _HIT_COLUMNS.format(
    hit_time="try_cast(trim(hit_time_gmt) AS BIGINT)", currency="CAST(NULL AS VARCHAR)", browser="browser"
) + " FROM hit_feed_increment"

CLICKSTREAM_INCREMENT_MERGE_SQL = f"""
WITH s AS ({_STORED_HITS}), e AS ({_EXPORT_HITS})
SELECT * FROM s
UNION ALL
SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.hitid_high = e.hitid_high AND s.hitid_low = e.hitid_low)
"""

CLICKSTREAM_BRONZE_PROMOTION_SQL = f"""
WITH s AS ({_STORED_HITS}), e AS ({_EXPORT_HITS})
SELECT * FROM s
UNION ALL
SELECT * FROM e
WHERE utc_date BETWEEN (SELECT max(utc_date) FROM hit_feed) AND DATE '2023-07-14'
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.hitid_high = e.hitid_high AND s.hitid_low = e.hitid_low)
"""

_PROMOTED_TRANSACTIONS = """
m AS (SELECT max(utc_date) AS mark FROM shop_transactions),
promoted AS (
    SELECT * FROM shop_transactions WHERE utc_date < (SELECT mark FROM m)
    UNION ALL
    SELECT DISTINCT * FROM (
        SELECT * FROM shop_transactions WHERE utc_date BETWEEN (SELECT mark FROM m) AND DATE '2023-07-14'
        UNION ALL
        SELECT * FROM transaction_increment WHERE utc_date BETWEEN (SELECT mark FROM m) AND DATE '2023-07-14'))
"""

TRANSACTIONS_BRONZE_PROMOTION_SQL = "WITH " + _PROMOTED_TRANSACTIONS + " SELECT * FROM promoted"

BRONZE_REFRESH_SQL = f"""
WITH s AS ({_STORED_HITS}), e AS ({_EXPORT_HITS}),
hits AS (
    SELECT * FROM s
    UNION ALL
    SELECT * FROM e
    WHERE utc_date BETWEEN (SELECT max(utc_date) FROM hit_feed) AND DATE '2023-07-14'
      AND NOT EXISTS (SELECT 1 FROM s WHERE s.hitid_high = e.hitid_high AND s.hitid_low = e.hitid_low)),
{_PROMOTED_TRANSACTIONS.strip()}
SELECT 'hit_feed' AS table_name, utc_date AS day, count(*) AS rows FROM hits
WHERE utc_date BETWEEN (SELECT max(utc_date) FROM hit_feed) AND DATE '2023-07-14' GROUP BY utc_date
UNION ALL
SELECT 'shop_transactions', utc_date, count(*) FROM promoted
WHERE utc_date BETWEEN (SELECT mark FROM m) AND DATE '2023-07-14' GROUP BY utc_date
UNION ALL
SELECT 'shoppers', snapshot_date, count(*) FROM shoppers
WHERE snapshot_date BETWEEN DATE '2023-07-13' AND DATE '2023-07-14' GROUP BY snapshot_date
UNION ALL
SELECT 'product_catalog', snapshot_date, count(*) FROM product_catalog
WHERE snapshot_date BETWEEN DATE '2023-07-13' AND DATE '2023-07-14' GROUP BY snapshot_date
"""

TRANSACTIONS_UPSERT_SQL = """
WITH u AS (SELECT 0 AS src, * FROM shop_transactions UNION ALL SELECT 1, * FROM transaction_increment)
SELECT * EXCLUDE (src, r) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, transaction_type ORDER BY loaded_at DESC, src DESC) AS r
    FROM u) WHERE r = 1
"""

TRANSACTION_QUARANTINE_SQL = """
SELECT order_id, transaction_type, utc_date, loaded_at,
    CASE WHEN email IS NULL OR trim(email) = '' THEN 'null_email'
         WHEN transaction_type IS NULL OR transaction_type NOT IN ('purchase', 'return', 'exchange') THEN 'bad_type'
         WHEN items IS NULL OR len(items) = 0 THEN 'empty_basket'
         WHEN total_item_quantity IS NULL OR total_item_quantity <> len(items) THEN 'bad_quantity'
         WHEN total_purchase_usd IS NULL OR isnan(total_purchase_usd) OR total_purchase_usd < 0 THEN 'bad_amount'
         WHEN transaction_timestamp IS NULL
              OR NOT regexp_matches(transaction_timestamp,
                     '^\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}(:?\\d{2})?)?$')
              OR try_cast(transaction_timestamp AS TIMESTAMPTZ) IS NULL THEN 'bad_timestamp'
    END AS reason
FROM shop_transactions
"""
