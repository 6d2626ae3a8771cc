"""File streams over exported tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.tables import SCHEMAS

STATE_STORE = "spark.sql.streaming.stateStore"
#: A state store that keeps its rows on disk and a bounded share of them in memory.
DISK_STATE = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None, pattern: str | None = None
) -> DataFrame:
    """Stream the exports of one table from ``folder``.

    Exports are matched by ``pattern``, by default ``<table>.parquet`` and later
    ones such as ``<table>-2023-07-15.parquet`` or ``<table>.2.parquet``. Each is
    a Parquet file or a folder of them, as Spark writes it, and is read with the
    table's declared schema, never inferred.
    """
    names = pattern or f"{table}{{,-*,.*}}.parquet"
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{names}")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk, unless the session names a state store itself."""
    named = spark.conf.get(f"{STATE_STORE}.providerClass", None) is not None
    ours = {} if named else {k: v for k, v in DISK_STATE.items() if spark.conf.get(k, None) is None}
    for name, value in ours.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in ours:
            spark.conf.unset(name)


def run_to_end(writer) -> None:
    """Start a stream writer that processes everything available, then wait for it to finish."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
