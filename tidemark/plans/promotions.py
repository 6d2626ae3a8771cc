"""Promotions into bronze that survive a stop at any point.

A promotion first stores the new contents of its days in a folder of their
own and notes them in a log next to bronze. Only then does it replace the
days in bronze. A run that finds an unfinished entry writes those contents
again before anything else, so half-written days never serve as a starting
point.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from tidemark.operators import merge
from tidemark.sources.layers import Lake, read_table, write_days

LOG = "_promotions"
LOG_SCHEMA = T.StructType(
    [
        T.StructField("step", T.LongType()),
        T.StructField("as_of", T.StringType()),
        T.StructField("first_day", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("finished", T.BooleanType()),
    ]
)
#: First day of a load into an empty table.
BEGINNING = "0001-01-01"


def _entries(spark: SparkSession, lake: Lake, table: str) -> list[Row]:
    """The log of one table, oldest entry first; it has two short rows per promotion."""
    return read_table(spark, lake.bronze(f"{LOG}/{table}/log"), LOG_SCHEMA).orderBy("step").collect()


def _note(spark: SparkSession, lake: Lake, table: str, *entry: object) -> None:
    row = spark.createDataFrame([entry], LOG_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(lake.bronze(f"{LOG}/{table}/log"))


def held_schema(spark: SparkSession, lake: Lake, table: str, declared: T.StructType) -> T.StructType:
    """``declared`` and, before its day column, every column that promotions have added to the table."""
    entries = _entries(spark, lake, table)
    if not entries:
        return declared
    return merge.with_added_columns(declared, spark.read.parquet(entries[-1]["content"]).schema)


def is_promoted(spark: SparkSession, lake: Lake, table: str) -> bool:
    return bool(_entries(spark, lake, table))


def finish_interrupted(spark: SparkSession, lake: Lake, table: str, sort_cols: tuple[str, ...]) -> list[Row]:
    """Write the contents of an interrupted replacement again; return the log as it was."""
    entries = _entries(spark, lake, table)
    if entries and not entries[-1]["finished"]:
        last = entries[-1]
        write_days(spark.read.parquet(last["content"]), lake.bronze(table), sort_cols=sort_cols)
        _note(spark, lake, table, last["step"] + 1, last["as_of"], last["first_day"], last["content"], True)
    return entries


def first_day(entries: list[Row], bronze: DataFrame, as_of: dt.date) -> str:
    """The first day to promote for ``as_of``, given the table's log and contents.

    That is the latest day in bronze, or, when ``as_of`` was promoted before,
    the day that run started from, so that a rerun covers the same days.
    """
    earlier = [e["first_day"] for e in entries if e["as_of"] == as_of.isoformat()]
    if earlier:
        return earlier[0]
    mark = merge.high_water_mark(bronze)
    return mark.isoformat() if mark else BEGINNING


def mark_before(spark: SparkSession, lake: Lake, table: str, as_of: dt.date) -> dt.date | None:
    """The latest day that bronze held before ``as_of`` was first promoted, None if it was empty."""
    first_days = [e["first_day"] for e in _entries(spark, lake, table) if e["as_of"] == as_of.isoformat()]
    return dt.date.fromisoformat(first_days[0]) if first_days and first_days[0] != BEGINNING else None


def replace_days(
    lake: Lake, table: str, content: DataFrame, as_of: dt.date | None, first_day: str, sort_cols: tuple[str, ...]
) -> list[dt.date]:
    """Replace the days that ``content`` holds in bronze; return them.

    Merges that aren't bound to a run date pass None as ``as_of``.
    """
    spark = content.sparkSession
    path = lake.bronze(f"{LOG}/{table}/content-{uuid.uuid4().hex[:12]}")
    content.write.parquet(path)
    content = spark.read.schema(content.schema).parquet(path)
    step, run = len(_entries(spark, lake, table)), as_of.isoformat() if as_of else None
    _note(spark, lake, table, step, run, first_day, path, False)
    write_days(content, lake.bronze(table), sort_cols=sort_cols)
    _note(spark, lake, table, step + 1, run, first_day, path, True)
    return [r["utc_date"] for r in content.select("utc_date").distinct().collect()]
