"""Merging later exports into stored tables: schema alignment, new-hit
detection, restatement upserts and the high-water mark."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import BRONZE_HITS, SILVER_TRANSACTIONS
from tidemark.functions.columns import parse_iso_timestamp

HIT_ID = ["hitid_high", "hitid_low"]
TRANSACTION_KEY = ["order_id", "transaction_type"]


def high_water_mark(table: DataFrame, day_col: str = "utc_date") -> dt.date | None:
    """Latest day held by a table, or None when it has no rows."""
    return table.agg(F.max(day_col).alias("d")).first()["d"]


def align_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``df`` in the columns and types of ``schema``.

    Missing columns become NULL, and so do values that don't fit a retyped
    column, such as empty text in an integer column.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = []
    for f in schema.fields:
        if f.name not in have:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif have[f.name] == f.dataType:
            cols.append(F.col(f.name))
        elif isinstance(have[f.name], T.StringType):
            cols.append(F.trim(F.col(f.name)).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def with_added_columns(schema: T.StructType, incoming: T.StructType) -> T.StructType:
    """``schema`` and, before its last column, those of ``incoming`` that it lacks."""
    added = [f for f in incoming.fields if f.name not in schema.fieldNames()]
    return T.StructType([*schema.fields[:-1], *added, schema.fields[-1]])


def align_hits(hits: DataFrame) -> DataFrame:
    """Hits of any export in the bronze schema."""
    return align_to(hits, BRONZE_HITS)


def first_copy_per_hit(hits: DataFrame, priority: Column | None = None) -> DataFrame:
    """One row per hit id; with ``priority``, the row with the lowest priority value wins."""
    if priority is None:
        return hits.dropDuplicates(HIT_ID)
    cols = [c for c in hits.columns if c not in HIT_ID]
    best = F.min(F.struct(priority.alias("__p"), *[F.col(c) for c in cols])).alias("b")
    return hits.groupBy(*HIT_ID).agg(best).select(*HIT_ID, *[F.col(f"b.{c}").alias(c) for c in cols]).select(
        *hits.columns
    )


def hits_not_in(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidate hits whose id is not already stored.

    A hit that is sent again keeps its day, so only the candidates' days are
    read from the stored table, however long its history.
    """
    days = [r["utc_date"] for r in candidates.select("utc_date").distinct().collect()]
    same_days = F.col("utc_date").isNull() | F.col("utc_date").isin([d.isoformat() for d in days if d])
    return candidates.join(stored.where(same_days).select(*HIT_ID), HIT_ID, "left_anti")


def upsert_winners(stored: DataFrame, export: DataFrame) -> DataFrame:
    """One row per (order_id, transaction_type): the greatest ``loaded_at`` wins, the export on ties.

    Grouping treats a NULL transaction type as a key value of its own. The
    winner is an ordered struct maximum, which Spark combines on the map side.
    """
    cols = stored.columns
    tagged = stored.withColumn("__src", F.lit(0)).unionByName(export.withColumn("__src", F.lit(1)))
    best = F.max(F.struct(F.col("loaded_at").alias("__t"), F.col("__src"), *[F.col(c) for c in cols]))
    return tagged.groupBy(*TRANSACTION_KEY).agg(best.alias("b")).select(*[F.col(f"b.{c}").alias(c) for c in cols])


def silver_transactions(bronze: DataFrame, as_of: Column) -> DataFrame:
    """Typed silver rows: the timestamp parsed, the run date stamped, ``loaded_at`` dropped."""
    return bronze.select(
        "order_id",
        "email",
        "transaction_type",
        "items",
        "total_item_quantity",
        "total_purchase_usd",
        parse_iso_timestamp(F.col("transaction_timestamp")).alias("timestamp"),
        "utc_date",
        F.date_format(as_of, "yyyy-MM-dd").alias("last_modified"),
    ).select(*[f.name for f in SILVER_TRANSACTIONS.fields])
