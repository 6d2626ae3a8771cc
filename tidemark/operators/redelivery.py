"""Comparison of what two exports say about the same records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.merge import align_to


def _exact_text(name: str, kind: T.DataType) -> Column:
    """A column's value as text that is equal exactly when the values are equal."""
    value = F.col(name)
    if isinstance(kind, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(value)
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(value).cast("string")
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return (value + F.lit(0.0)).cast("string")  # gives both zeros the same sign
    return value.cast("string")


def redelivery_comparison(first: DataFrame, later: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Per column: how many keys both exports hold, and for how many the later one brings a value the first lacks.

    The later export is read in the first one's types. Keys may be NULL and
    may repeat. Only rows of keys that the later export holds are compared;
    they are cut into single values, and equal values of a key are combined
    before they are shuffled, so a key with any number of rows fits.
    """
    columns = [c for c in first.columns if c in later.columns and c not in keys]
    shape = T.StructType([first.schema[c] for c in (*keys, *columns)])
    later = align_to(later, shape)
    wanted = later.select(*[F.col(k).alias(f"wanted_{k}") for k in keys]).distinct()
    same_key = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"wanted_{k}")) for k in keys])
    first = first.select(*keys, *columns).join(wanted, same_key, "left_semi")

    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), _exact_text(c, shape[c].dataType).alias("value")) for c in columns])

    def values(rows: DataFrame, is_later: bool) -> DataFrame:
        return rows.select(*keys, F.lit(is_later).alias("is_later"), F.inline(cells))

    in_first, in_later = F.max(~F.col("is_later")).alias("in_first"), F.max("is_later").alias("in_later")
    held = values(first, False).unionByName(values(later, True)).groupBy(*keys, "column_name", "value").agg(in_first, in_later)
    per_key = held.groupBy(*keys, "column_name").agg(
        F.max("in_first").alias("shared"), F.max(F.col("in_later") & ~F.col("in_first")).alias("changed")
    )
    counts = per_key.groupBy("column_name").agg(
        F.count_if("shared").alias("shared_keys"), F.count_if(F.col("shared") & F.col("changed")).alias("changed_keys")
    )
    names = first.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(counts, "column_name", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.coalesce("shared_keys", F.lit(0)).alias("shared_keys"),
        F.coalesce("changed_keys", F.lit(0)).alias("changed_keys"),
    )
