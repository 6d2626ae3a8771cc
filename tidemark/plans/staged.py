"""Loading bronze from export batches that collect in stage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.merge import align_to
from tidemark.sources.batches import BATCH, common_schema, read_batches
from tidemark.sources.layers import Lake, job_lake, write_days
from tidemark.sources.tables import BRONZE_HITS, TRANSACTIONS, read_export

#: Column that names the export a bronze row came with.
EXPORT = "source_export"

#: Bronze tables, their declared columns, and the exports that feed them.
FEEDS = {
    "clickstream": (BRONZE_HITS, ("hit_feed", "hit_feed_increment")),
    "transactions": (TRANSACTIONS, ("shop_transactions", "transaction_increment")),
}


def stage_yearly_batches(lake: Lake, name: str, export: DataFrame) -> None:
    """Lay an export into stage with one batch folder per calendar year.

    The folders lie in ``<export>/yearly/year=<year>`` and are named by the
    batch's first and last day, clipped to the export's own days. Staging an
    export again replaces its yearly batches and no other folder.
    """
    ends = export.agg(F.min("utc_date").alias("first_day"), F.max("utc_date").alias("last_day")).first()
    year = F.year("utc_date")
    first = F.greatest(F.lit(ends["first_day"]).cast("date"), F.make_date(year, F.lit(1), F.lit(1)))
    last = F.least(F.lit(ends["last_day"]).cast("date"), F.make_date(year, F.lit(12), F.lit(31)))
    label = F.concat_ws("-", F.date_format(first, "MM-dd-yyyy"), F.date_format(last, "MM-dd-yyyy"))
    batches = export.withColumns({"batch_year": year, "batch_days": label})
    batches.write.mode("overwrite").partitionBy("batch_year", "batch_days").parquet(f"{lake.stage(name)}/yearly")


def load_staged_batches(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rebuild bronze clickstream and transactions from every staged batch; count what each batch brought.

    Repeated rows are kept. Bronze rows carry the names of their export and
    batch in ``source_export`` and ``source_batch``, and the counts are taken
    from the stored tables.
    """
    brought = []
    for table, (declared, exports) in FEEDS.items():
        staged = {name: read_batches(spark, lake.stage(name), declared) for name in exports}
        held = T.StructType([*declared.fields, T.StructField(BATCH, T.StringType())])
        schema = common_schema(held, [rows.schema for rows in staged.values()])
        rows = [align_to(batches, schema).withColumn(EXPORT, F.lit(name)) for name, batches in staged.items()]
        write_days(reduce(DataFrame.unionByName, rows), lake.bronze(table), sort_cols=(EXPORT, BATCH), replace="all")
        stored = spark.read.parquet(lake.bronze(table))
        counts = stored.groupBy(EXPORT, BATCH, "utc_date").agg(F.count(F.lit(1)).alias("rows"))
        brought.append(counts.select(F.col(EXPORT).alias("export_name"), F.col(BATCH).alias("batch"), "utc_date", "rows"))
    return reduce(DataFrame.unionByName, brought)


def staged_batch_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stage four exports as yearly batches, load bronze from all staged batches and report rows per batch and day."""
    lake = job_lake(spark, "staged-batches", root)
    for _, exports in FEEDS.values():
        for name in exports:
            stage_yearly_batches(lake, name, read_export(spark, source_dir, name))
    return load_staged_batches(spark, lake)


# Reference SQL for DuckDB, over views named after the source tables.
_BATCH_COUNTS = """
SELECT '{table}' AS export_name,
       strftime(greatest(min(e.first_day), make_date(year(t.utc_date), 1, 1)), '%m-%d-%Y') || '-' ||
       strftime(least(min(e.last_day), make_date(year(t.utc_date), 12, 31)), '%m-%d-%Y') AS batch,
       t.utc_date, count(*) AS rows
FROM {table} t, (SELECT min(utc_date) AS first_day, max(utc_date) AS last_day FROM {table}) e
GROUP BY t.utc_date
"""
STAGED_BATCH_LOAD_SQL = " UNION ALL ".join(_BATCH_COUNTS.format(table=t) for _, tables in FEEDS.values() for t in tables)
