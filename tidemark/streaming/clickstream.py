"""Streaming clickstream jobs: resent-hit removal into bronze and exact
distinct counts per day or per event-time hour.

Late rows of any age must count, so no watermark drops state: the distinct
keys seen so far live in the checkpointed state store, which keeps them on
disk because they grow with the clickstream. Results are written per
micro-batch keyed by the batch id, so a replayed batch after a restart
rewrites identical rows rather than adding to them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import merge
from tidemark.plans.bronze import CLICKSTREAM_INCREMENT_MERGE_SQL
from tidemark.session import run_folder
from tidemark.sources.layers import read_table, write_days
from tidemark.sources.tables import BRONZE_HITS
from tidemark.streaming.sources import run_to_end, state_on_disk, table_stream

HIT_KEY = ("hitid_high", "hitid_low")
VISITOR_KEY = ("visid_high", "visid_low")


def dedup_hits_into_bronze(streams: list[DataFrame], bronze_path: str, checkpoint: str) -> None:
    """Append hits to bronze, one row per hit id, from streams listed in order of precedence.

    Each micro-batch keeps the first copy of every id (an earlier stream
    wins within a batch) and appends only ids bronze does not hold yet; a
    batch replayed after a stop therefore appends nothing twice.
    """
    aligned = [merge.align_hits(s).withColumn("__rank", F.lit(i)) for i, s in enumerate(streams)]
    source = reduce(DataFrame.unionByName, aligned)

    def append_new(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = merge.first_copy_per_hit(batch, F.col("__rank")).drop("__rank")
        stored = read_table(spark, bronze_path, BRONZE_HITS)
        new = merge.hits_not_in(firsts, stored)
        write_days(new, bronze_path, sort_cols=HIT_KEY, mode="append")

    run_to_end(source.writeStream.foreachBatch(append_new).option("checkpointLocation", checkpoint))


def streaming_clickstream_dedup(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream both clickstream exports into bronze without resent copies; return bronze."""
    run = root or run_folder(spark, "stream-dedup")
    bronze_path = f"{run}/bronze/hit_feed"
    streams = [table_stream(spark, source_dir, "hit_feed"), table_stream(spark, source_dir, "hit_feed_increment")]
    dedup_hits_into_bronze(streams, bronze_path, f"{run}/checkpoints/dedup")
    return read_table(spark, bronze_path, BRONZE_HITS)


def _keys(stream: DataFrame, bucket: Column, kind: str, cols: tuple[str, ...]) -> DataFrame:
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return stream.where(present).select(
        bucket.alias("bucket"), F.lit(kind).alias("kind"), *[F.col(c).alias(f"k{i}") for i, c in enumerate(cols)]
    )


def distinct_counts(stream: DataFrame, bucket: Column, key_sets: dict[str, tuple[str, ...]], sink_path: str,
                    checkpoint: str) -> None:
    """Maintain exact distinct counts of each key set per bucket from a stream.

    Keys are deduplicated in state and counted per (bucket, kind) in update
    mode; every micro-batch appends its updated counts with the batch id.
    """
    keys = reduce(DataFrame.unionByName, [_keys(stream, bucket, k, cols) for k, cols in key_sets.items()])
    width = max(len(c) for c in key_sets.values())
    counts = keys.dropDuplicates(["bucket", "kind", *[f"k{i}" for i in range(width)]]).groupBy("bucket", "kind").agg(
        F.count(F.lit(1)).alias("n")
    )

    def append_counts(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(sink_path)

    writer = counts.writeStream.outputMode("update").foreachBatch(append_counts)
    with state_on_disk(stream.sparkSession):
        run_to_end(writer.option("checkpointLocation", checkpoint))


def latest_counts(spark: SparkSession, sink_path: str, bucket_name: str, kinds: dict[str, str]) -> DataFrame:
    """The latest count of every bucket and kind, one column per kind (0 when never counted)."""
    updates = spark.read.parquet(sink_path)
    latest = updates.groupBy("bucket", "kind").agg(F.max_by("n", "batch_id").alias("n"))
    return latest.groupBy(F.col("bucket").alias(bucket_name)).agg(
        *[F.coalesce(F.max(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).alias(col) for k, col in kinds.items()]
    )


def streaming_daily_visitors(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Continuously updated exact unique visitors and hits per day, read back at the end of the stream."""
    run = root or run_folder(spark, "stream-daily")
    sink = f"{run}/gold/daily_visitors_updates"
    distinct_counts(
        table_stream(spark, source_dir, "hit_feed"),
        F.col("utc_date"),
        {"visitors": VISITOR_KEY, "hits": HIT_KEY},
        sink,
        f"{run}/checkpoints/daily",
    )
    return latest_counts(spark, sink, "utc_date", {"visitors": "unique_visitors", "hits": "unique_hits"})


def hour_start(epoch_seconds: Column) -> Column:
    """Start of the UTC hour holding an epoch-seconds instant."""
    return F.timestamp_seconds(F.floor(epoch_seconds / F.lit(3600)) * F.lit(3600))


def streaming_hourly_hits(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Hits and visitors per event-time hour, late hits included."""
    run = root or run_folder(spark, "stream-hourly")
    sink = f"{run}/gold/hourly_hits_updates"
    distinct_counts(
        table_stream(spark, source_dir, "hit_feed"),
        hour_start(F.col("hit_time_gmt")),
        {"hits": HIT_KEY, "visitors": VISITOR_KEY},
        sink,
        f"{run}/checkpoints/hourly",
    )
    return latest_counts(spark, sink, "window_start", {"hits": "hits", "visitors": "visitors"})


# Reference SQL (DuckDB, over views named after the source tables) for the
# final results once every row has been processed.
STREAMING_DAILY_VISITORS_SQL = """
SELECT utc_date, count(DISTINCT visid_high || ':' || visid_low) AS unique_visitors,
       count(DISTINCT hitid_high || ':' || hitid_low) AS unique_hits
FROM hit_feed GROUP BY utc_date
"""

STREAMING_HOURLY_HITS_SQL = """
SELECT make_timestamp(CAST(floor(hit_time_gmt / 3600) * 3600 AS BIGINT) * 1000000) AS window_start,
       count(DISTINCT hitid_high || ':' || hitid_low) AS hits,
       count(DISTINCT visid_high || ':' || visid_low) AS visitors
FROM hit_feed GROUP BY ALL
"""

# Arriving in order, the stream keeps the stored copy of every hit id, as
# the batch merge does.
STREAMING_CLICKSTREAM_DEDUP_SQL = CLICKSTREAM_INCREMENT_MERGE_SQL
