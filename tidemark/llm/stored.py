"""Intermediate tables written to the shared checkpoint folder, so that lost executors cost no earlier work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``spark.checkpoint.dir`` and return it as read from there."""
    path = run_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first of ``name_``, ``name__``, ... that isn't a column of ``df``, whatever the case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
