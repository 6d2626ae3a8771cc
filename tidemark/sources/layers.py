"""Storage layout of the lake and the writes the jobs use.

A lake is a root folder holding one folder per layer (stage, bronze, silver,
gold, findings) and one table folder per layer and table. Fact tables are
partitioned by day; writes replace only the days present in the written
data (dynamic partition overwrite), so reruns are idempotent and older days
survive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import run_folder

LAYERS = ("stage", "bronze", "silver", "gold", "findings")


@dataclass(frozen=True)
class Lake:
    """Locations of every layer table below one root folder."""

    root: str

    def path(self, layer: str, table: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def stage(self, table: str) -> str:
        return self.path("stage", table)

    def bronze(self, table: str) -> str:
        return self.path("bronze", table)

    def silver(self, table: str) -> str:
        return self.path("silver", table)

    def gold(self, table: str) -> str:
        return self.path("gold", table)

    def findings(self, table: str) -> str:
        return self.path("findings", table)


def job_lake(spark: SparkSession, label: str, root: str | None = None) -> Lake:
    """The lake at ``root``, which outlives the job, or else a new one in the session's shared work folder."""
    return Lake(root or run_folder(spark, label))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a layer table with a declared schema; a table not yet written reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).load(path).select(*[F.col(f"`{n}`") for n in schema.fieldNames()])


def write_days(
    df: DataFrame,
    path: str,
    day_col: str = "utc_date",
    sort_cols: tuple[str, ...] = (),
    mode: str = "overwrite",
    fmt: str = "parquet",
    replace: str = "days",
) -> None:
    """Write ``df`` partitioned by ``day_col``.

    With ``mode="overwrite"``, ``replace="days"`` replaces only the days the
    data holds and ``replace="all"`` replaces the whole table; ``mode="append"``
    adds files. Rows are range-partitioned on the day and the sort columns, so one busy
    day is spread over several tasks instead of landing in one, and every
    file is sorted by the sort columns within its day.
    """
    keys: list[Column] = [F.col(day_col)] + [F.col(c) for c in sort_cols]
    (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .write.format(fmt)
        .mode(mode)
        .option("partitionOverwriteMode", "dynamic" if replace == "days" else "static")
        .partitionBy(day_col)
        .save(path)
    )


def clear_days(like: DataFrame, path: str, days: list[str], day_col: str = "utc_date") -> None:
    """Leave no rows in the given days of a table with the columns of ``like``.

    Replacing days by their new rows can't reach a day without any.
    """
    empty = like.sparkSession.createDataFrame([], like.drop(day_col).schema)
    for day in days:
        empty.write.mode("overwrite").parquet(f"{path}/{day_col}={day}")


def write_whole(df: DataFrame, path: str, order_cols: tuple[str, ...] = (), fmt: str = "parquet") -> None:
    """Overwrite an unpartitioned small table (a report), as one file in ``order_cols`` order."""
    out = df.coalesce(1)
    if order_cols:
        out = out.sortWithinPartitions(*order_cols)
    out.write.format(fmt).mode("overwrite").save(path)
