"""Scalar column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation. None of them depends on the session time zone
or on ANSI mode: dates are computed from epoch values, and parsing and
division use the ``try_`` forms that give NULL instead of raising.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SECONDS_PER_DAY = 86_400

# The two transaction types that count as sales; compared exactly.
SALE_TYPES = ("purchase", "return")

# ISO-style date-time text: date, space or T, time, optional fraction and
# optional zone (Z or a numeric offset).
ISO_DATETIME = (
    r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}(?::?\d{2})?)?$"
)


def type_name(data_type: T.DataType) -> str:
    """Spark's short SQL name of a type: bigint, int, string, date, array<string>, ..."""
    return data_type.simpleString()


def epoch_day(seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return epoch_day(F.unix_seconds(ts))


def parse_iso_timestamp(text: Column) -> Column:
    """Read ISO-style date-time text as a timestamp; text without a zone is UTC.

    Any other text (``dd/MM/yyyy`` forms, ``invalid``, impossible dates)
    gives NULL rather than an error.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, ISO_DATETIME, i)

    seconds = F.concat(part(6), F.when(part(7) != "", part(7)).otherwise(F.lit("")))
    zone = F.when(part(8).isin("", "Z"), F.lit("UTC")).otherwise(part(8))
    parsed = F.try_make_timestamp(
        part(1).cast("int"),
        part(2).cast("int"),
        part(3).cast("int"),
        part(4).cast("int"),
        part(5).cast("int"),
        seconds.cast(T.DecimalType(16, 6)),
        zone,
    )
    return F.when(text.rlike(ISO_DATETIME), parsed)


def symmetric_pct_difference(current: Column, previous: Column) -> Column:
    """Change over the mean of two values, rounded half-up to two places, times 100, as text.

    NULL for a missing previous value or a zero divisor.
    """
    ratio = F.try_divide(current - previous, (current + previous) / F.lit(2.0))
    return (F.round(ratio, 2) * F.lit(100)).cast("string")


def ascii_lower(text: Column) -> Column:
    """Lower-case the ASCII letters only, leaving every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def basket_size(items: Column) -> Column:
    """Number of elements of a basket, 0 for a NULL basket."""
    return F.when(items.isNull(), F.lit(0)).otherwise(F.size(items))


def is_nan_safe(c: Column, data_type: T.DataType) -> Column:
    """``isnan`` for float and double columns, false for every other type."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.isnan(c)
    return F.lit(False)


def year_month_text(day: Column) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(day, "yyyy-MM")


def month_index(day: Column) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1
