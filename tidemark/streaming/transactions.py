"""Streaming silver transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.merge import silver_transactions
from tidemark.session import run_folder
from tidemark.sources.layers import read_table
from tidemark.sources.tables import SILVER_TRANSACTIONS
from tidemark.streaming.sources import run_to_end, table_stream


def stream_silver(streams: list[DataFrame], silver_path: str, checkpoint: str) -> None:
    """Turn arriving transaction rows into typed silver rows, appended by day.

    The file sink commits each micro-batch in its own log together with the
    source offsets, so a restart neither drops nor repeats a source row.
    ``last_modified`` is the processing day.
    """
    source = streams[0]
    for more in streams[1:]:
        source = source.unionByName(more)
    rows = silver_transactions(source, F.current_date())
    run_to_end(
        rows.writeStream.format("parquet")
        .partitionBy("utc_date")
        .option("path", silver_path)
        .option("checkpointLocation", checkpoint)
    )


def streaming_silver_transactions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream both transaction exports into silver and return silver read back."""
    run = root or run_folder(spark, "stream-silver")
    path = f"{run}/silver/transactions"
    stream_silver(
        [table_stream(spark, source_dir, "shop_transactions"), table_stream(spark, source_dir, "transaction_increment")],
        path,
        f"{run}/checkpoints/silver",
    )
    return read_table(spark, path, SILVER_TRANSACTIONS)
