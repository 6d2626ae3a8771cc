"""Data-quality profiles: NULL and missing counts, repeated rows and keys,
categorical values, time ranges, schema drift and row validation.

Profiles are returned as DataFrames of findings, never printed, so a caller
can store them next to the data they describe. Each profile needs few passes
over its input: every per-column count and range of a table comes from one
aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import basket_size, is_nan_safe, parse_iso_timestamp, type_name

HIT_KEY = ("hitid_high", "hitid_low")
CATEGORICAL_HIT_COLUMNS = ("campaign", "currency", "os", "pagename")
HIT_TIME_COLUMNS = ("cust_hit_time_gmt", "first_hit_time_gmt", "hit_time_gmt", "visit_start_time_gmt")
#: Column that tells the members of each dimension snapshot apart.
SNAPSHOT_KEYS = {"shoppers": "email", "product_catalog": "product_id"}
TRANSACTION_TYPES = ("purchase", "return", "exchange")


def _findings(check: str, subject: Column, value: Column) -> list[Column]:
    return [F.lit(check).alias("check"), subject.cast("string").alias("subject"), value.cast("string").alias("value")]


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _type_map(df: DataFrame) -> Column:
    pairs = [x for f in df.schema.fields for x in (F.lit(f.name), F.lit(type_name(f.dataType)))]
    return F.create_map(*pairs)


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """NULL count and type of every column, and the table's row count, in one pass."""
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns],
    )
    long = counts.unpivot(["__rows"], list(df.columns), "column_name", "null_count")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        _type_map(df)[F.col("column_name")].alias("column_type"),
        F.col("null_count").cast("bigint").alias("null_count"),
        F.col("__rows").alias("rows"),
    )


def duplicate_row_count(df: DataFrame, table_name: str, copy_key: Sequence[str] | None = None) -> DataFrame:
    """Rows, distinct whole rows and their difference.

    ``copy_key`` names columns whose equal values mark exact copies; when a
    table guarantees that, distinct rows are counted on those columns alone,
    which shuffles far less than whole rows.
    """
    keys = list(copy_key) if copy_key else list(df.columns)
    per_row = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_row.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
    )


def key_text(key_cols: Sequence[str]) -> Column:
    """Text of a key: integers in decimal, several parts joined by ``:``."""
    return F.concat_ws(":", *[F.col(c).cast("string") for c in key_cols])


def duplicate_keys(df: DataFrame, table_name: str, key_cols: Sequence[str]) -> DataFrame:
    """Non-NULL key values present on two or more rows, with their row count."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key_cols])
    return (
        df.where(present)
        .groupBy(*key_cols)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(table_name).alias("table_name"), key_text(key_cols).alias("key_value"), "rows")
    )


def column_findings(df: DataFrame, time_columns: Sequence[str] = ()) -> DataFrame:
    """``null_count`` of every column and ``min``/``max`` of the time columns, from one aggregate.

    Time columns hold epoch seconds; where an export brings them as text, they are compared as numbers.
    """
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).cast("string").alias(f"null_count|{c}") for c in df.columns]
    for c in [c for c in time_columns if c in df.columns]:
        seconds = F.trim(F.col(c).cast("string")).try_cast("bigint")
        aggs.append(F.min(seconds).cast("string").alias(f"min|{c}"))
        aggs.append(F.max(seconds).cast("string").alias(f"max|{c}"))
    wide = df.agg(*aggs)
    long = wide.unpivot([], wide.columns, "name", "value")
    parts = F.split(F.col("name"), r"\|", 2)
    return long.select(parts[0].alias("check"), parts[1].alias("subject"), "value")


def type_findings(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    rows = [("type", f.name, type_name(f.dataType)) for f in df.schema.fields]
    return spark.createDataFrame(rows, "check string, subject string, value string")


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each distinct value (NULL included) of each named column, as ``distinct_value`` findings."""
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("subject"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("kv")
    ).select("kv.subject", "kv.value")
    return stacked.distinct().select(F.lit("distinct_value").alias("check"), "subject", "value")


def clickstream_quality_report(hits: DataFrame, copy_key: Sequence[str] | None = HIT_KEY) -> DataFrame:
    """NULLs per column, repeated rows, column types, categorical values and time ranges of hits."""
    dup = duplicate_row_count(hits, "", copy_key).select(
        *_findings("duplicate_rows", F.lit("*"), F.col("repeated_rows"))
    )
    return _union(
        [
            column_findings(hits, HIT_TIME_COLUMNS),
            type_findings(hits),
            dup,
            distinct_values(hits, [c for c in CATEGORICAL_HIT_COLUMNS if c in hits.columns]),
        ]
    )


def transaction_quality_report(transactions: DataFrame, amount_col: str = "total_purchase_usd") -> DataFrame:
    """Missing values, repeated order ids, negative amounts and NULL counts of transactions."""
    fields = transactions.schema.fields
    aggs = []
    for f in fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull() | is_nan_safe(c, f.dataType)).cast("string").alias(f"missing_count|{f.name}"))
    for f in fields:
        aggs.append(F.count_if(F.col(f"`{f.name}`").isNull()).cast("string").alias(f"null_count|{f.name}"))
    wide = transactions.agg(*aggs)
    parts = F.split(F.col("name"), r"\|", 2)
    counts = wide.unpivot([], wide.columns, "name", "value").select(
        parts[0].alias("check"), parts[1].alias("subject"), "value"
    )
    dup = duplicate_keys(transactions, "", ["order_id"]).select(
        *_findings("duplicate_key", F.col("key_value"), F.col("rows"))
    )
    negative = transactions.where(F.col(amount_col) < 0).select(
        *_findings("negative_amount", F.col("order_id"), F.col(amount_col))
    )
    return _union([counts, dup, negative])


def schema_drift(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Columns added, removed or retyped between two tables, with non-NULL counts on each side."""
    spark = stored.sparkSession
    s_types = {f.name: type_name(f.dataType) for f in stored.schema.fields}
    i_types = {f.name: type_name(f.dataType) for f in incoming.schema.fields}
    diffs = []
    for name in list(s_types) + [n for n in i_types if n not in s_types]:
        s, i = s_types.get(name), i_types.get(name)
        if s is None:
            diffs.append((name, "added", None, i))
        elif i is None:
            diffs.append((name, "removed", s, None))
        elif s != i:
            diffs.append((name, "retyped", s, i))
    schema = "column_name string, change string, stored_type string, incoming_type string"
    changes = spark.createDataFrame(diffs, schema)
    if not diffs:
        return changes.select("*", F.lit(None).cast("bigint").alias("stored_values"),
                              F.lit(None).cast("bigint").alias("incoming_values"))

    def value_counts(df: DataFrame, names: list[str], alias: str) -> DataFrame:
        if not names:
            return spark.createDataFrame([], f"column_name string, {alias} bigint")
        wide = df.agg(*[F.count(F.col(f"`{n}`")).alias(n) for n in names])
        return wide.unpivot([], names, "column_name", alias)

    s_counts = value_counts(stored, [d[0] for d in diffs if d[2] is not None], "stored_values")
    i_counts = value_counts(incoming, [d[0] for d in diffs if d[3] is not None], "incoming_values")
    return (
        changes.join(F.broadcast(s_counts), "column_name", "left")
        .join(F.broadcast(i_counts), "column_name", "left")
        .select("column_name", "change", "stored_type", "incoming_type", "stored_values", "incoming_values")
    )


def quarantine_reason() -> Column:
    """The first failing validation check of a transaction row, NULL when all pass."""
    email, kind, items = F.col("email"), F.col("transaction_type"), F.col("items")
    quantity, amount, text = F.col("total_item_quantity"), F.col("total_purchase_usd"), F.col("transaction_timestamp")
    return (
        F.when(email.isNull() | (F.trim(email) == ""), F.lit("null_email"))
        .when(~F.coalesce(kind.isin(*TRANSACTION_TYPES), F.lit(False)), F.lit("bad_type"))
        .when(items.isNull() | (F.size(items) == 0), F.lit("empty_basket"))
        .when(quantity.isNull() | (quantity != basket_size(items)), F.lit("bad_quantity"))
        .when(amount.isNull() | F.isnan(amount) | (amount < 0), F.lit("bad_amount"))
        .when(text.isNull() | parse_iso_timestamp(text).isNull(), F.lit("bad_timestamp"))
    )


def basket_consistency_check(transactions: DataFrame) -> DataFrame:
    """Rows whose reported unit count is NULL or differs from the basket's element count."""
    units = basket_size(F.col("items"))
    return transactions.where(
        F.col("total_item_quantity").isNull() | (F.col("total_item_quantity") != units)
    ).select(
        "order_id",
        "transaction_type",
        "utc_date",
        F.col("total_item_quantity").alias("reported_quantity"),
        units.cast("int").alias("basket_units"),
    )


def snapshot_findings(snapshots: DataFrame, table_name: str, key: str) -> DataFrame:
    """Findings for every snapshot of a dimension: NULLs per column, repeated rows, and keys with different rows.

    ``(table_name, snapshot_date, check, subject, value)``. Whole rows are
    counted first; all three checks then read those counts.
    """
    columns = snapshots.columns
    rows = snapshots.groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies"))

    def found(df: DataFrame, check: str, subject: Column, value: Column) -> DataFrame:
        return df.select(F.lit(table_name).alias("table_name"), "snapshot_date", F.lit(check).alias("check"),
                         subject.alias("subject"), value.cast("bigint").alias("value"))

    nulls = [F.sum(F.when(F.col(c).isNull(), F.col("__copies")).otherwise(0)).alias(f"__{c}") for c in columns]
    per_column = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"__{c}").alias("nulls")) for c in columns])
    whole = rows.groupBy("snapshot_date").agg(F.sum(F.col("__copies") - 1).alias("__repeats"), *nulls)
    conflicts = rows.groupBy("snapshot_date", key).agg(F.count(F.lit(1)).alias("__rows")).where("__rows > 1")
    return _union([
        found(whole.select("snapshot_date", F.inline(per_column)), "null_count", F.col("column"), F.col("nulls")),
        found(whole, "repeated_rows", F.lit("*"), F.col("__repeats")),
        found(conflicts, "key_conflict", F.col(key), F.col("__rows")),
    ])
