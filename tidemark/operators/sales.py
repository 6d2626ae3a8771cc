"""Return-adjusted sales: unit rows, return matching, the signed ledger and the
month-over-month report.

The report follows these rules:

* A unit is one basket element of a ``purchase`` or ``return`` row (types
  compared exactly) dated inside the report window; the window is applied
  before any matching, so purchases before it are invisible.
* Returns collapse to one row per product, customer email and return day,
  carrying the latest purchase day on or before it (NULL when there is none).
* Purchased units count +1 on their day only for customers with no return of
  that product in the window. A return day counts 0 in the month of its
  matched purchase, or -1 on its own day when nothing matches.
* A NULL email (or NULL product id) never matches anything.

Return matching uses windows rather than a range join. Units are first
summed per product, email and day, so a window partition holds at most one
row per day of the report window however busy the customer is: the running
maximum of purchase days gives the as-of match, and a whole-partition
maximum tells whether the customer returned the product at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import SALE_TYPES, symmetric_pct_difference
from tidemark.session import broadcast_if_small
from tidemark.sources.tables import SALES_REPORT

DEFAULT_LO = "2020-03-01"
DEFAULT_HI = "2023-03-31"

DateLike = str | dt.date


def _date(value: DateLike) -> Column:
    return F.lit(str(value)).cast("date")


def explode_items(transactions: DataFrame) -> DataFrame:
    """One row per basket element, with its 1-based position in the basket.

    Empty and NULL baskets give no rows; repeated elements and repeated input
    rows give their rows again.
    """
    return transactions.select(
        "order_id",
        "email",
        "transaction_type",
        "utc_date",
        F.posexplode("items").alias("position", "product_id"),
    ).select(
        "order_id",
        "email",
        "transaction_type",
        "utc_date",
        "product_id",
        (F.col("position") + 1).cast("int").alias("position"),
    )


def sale_units(
    transactions: DataFrame,
    lo: DateLike = DEFAULT_LO,
    hi: DateLike = DEFAULT_HI,
    product_id: str | None = None,
) -> DataFrame:
    """Purchase and return units dated within ``[lo, hi]``.

    With ``product_id`` given, baskets not holding it are skipped before
    they are exploded.
    """
    rows = transactions.where(
        F.col("utc_date").between(_date(lo), _date(hi))
        & F.col("transaction_type").isin(*SALE_TYPES)
    )
    if product_id is not None:
        rows = rows.where(F.array_contains("items", F.lit(product_id)))
    units = rows.select(
        "order_id",
        "email",
        "transaction_type",
        "utc_date",
        F.explode("items").alias("product_id"),
    )
    if product_id is not None:
        units = units.where(F.col("product_id") == F.lit(product_id))
    return units


def daily_units(units: DataFrame) -> DataFrame:
    """Units bought and returned per product, email and day."""
    return units.groupBy("product_id", "email", "utc_date").agg(
        F.sum(F.when(F.col("transaction_type") == "purchase", 1).otherwise(0)).alias("purchased"),
        F.sum(F.when(F.col("transaction_type") == "return", 1).otherwise(0)).alias("returned"),
    )


def match_returns(daily: DataFrame) -> DataFrame:
    """Add ``last_purchase`` (latest purchase day up to each day) and ``has_return``.

    Both are NULL-safe: rows whose email or product id is NULL never match,
    so they get NULL and false.
    """
    ordered = Window.partitionBy("product_id", "email").orderBy("utc_date")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = F.col("email").isNotNull() & F.col("product_id").isNotNull()
    last_purchase = F.max(F.when(F.col("purchased") > 0, F.col("utc_date"))).over(running)
    has_return = F.max(F.col("returned") > 0).over(whole)
    return daily.select(
        "*",
        F.when(known, last_purchase).alias("last_purchase"),
        F.when(known, has_return).otherwise(F.lit(False)).alias("has_return"),
    )


def return_asof_match(units: DataFrame) -> DataFrame:
    """One row per product, email and return day, with the latest purchase day on or before it."""
    return (
        match_returns(daily_units(units))
        .where(F.col("returned") > 0)
        .select(
            "product_id",
            "email",
            F.col("utc_date").alias("return_utc_date"),
            F.col("last_purchase").alias("purchase_utc_date"),
        )
    )


def purchases_without_return(units: DataFrame) -> DataFrame:
    """Purchased units of customers who never returned that product in the window."""
    returned = (
        units.where((F.col("transaction_type") == "return") & F.col("email").isNotNull())
        .select("product_id", "email")
        .distinct()
    )
    return (
        units.where(F.col("transaction_type") == "purchase")
        .join(returned, ["product_id", "email"], "left_anti")
        .select("product_id", "email", "order_id", "utc_date")
    )


def signed_unit_ledger(units: DataFrame) -> DataFrame:
    """Per-unit ledger: +1 per kept purchase unit, 0 or -1 per return day."""
    kept = purchases_without_return(units).select(
        "product_id",
        "email",
        F.col("utc_date").alias("transaction_date"),
        F.lit(1).alias("item_count"),
    )
    matched = return_asof_match(units).select(
        "product_id",
        "email",
        F.coalesce("purchase_utc_date", "return_utc_date").alias("transaction_date"),
        F.when(F.col("purchase_utc_date").isNotNull(), F.lit(0)).otherwise(F.lit(-1)).alias("item_count"),
    )
    return kept.unionByName(matched)


def ledger_entries(units: DataFrame) -> DataFrame:
    """The ledger summed per product, email and effective day.

    Each daily row gives at most two entries: its kept purchases, and its
    return count (0 on the matched purchase day, -1 on its own day). The
    monthly sums equal those of :func:`signed_unit_ledger`, without a join.
    """
    matched = match_returns(daily_units(units))
    bought = F.when(
        (F.col("purchased") > 0) & ~F.col("has_return"),
        F.struct(F.col("utc_date").alias("transaction_date"), F.col("purchased").alias("item_count")),
    )
    returned = F.when(
        F.col("returned") > 0,
        F.when(
            F.col("last_purchase").isNotNull(),
            F.struct(F.col("last_purchase").alias("transaction_date"), F.lit(0).cast("bigint").alias("item_count")),
        ).otherwise(
            F.struct(F.col("utc_date").alias("transaction_date"), F.lit(-1).cast("bigint").alias("item_count"))
        ),
    )
    entries = F.filter(F.array(bought, returned), lambda e: e.isNotNull())
    return matched.select("product_id", "email", F.inline(entries))


def monthly_net_units(entries: DataFrame) -> DataFrame:
    """Sum of signed units per product and calendar month of the effective day."""
    return entries.groupBy(
        "product_id",
        F.year("transaction_date").alias("transaction_year"),
        F.month("transaction_date").alias("transaction_month"),
    ).agg(F.sum("item_count").cast("bigint").alias("total_items_sold"))


def product_id_lookup(names: DataFrame) -> DataFrame:
    """The smallest product id carrying each exact product name, and how many ids carry it."""
    return (
        names.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.min("product_id").alias("product_id"), F.count(F.lit(1)).alias("id_count"))
    )


def product_price_lookup(catalog: DataFrame) -> DataFrame:
    """Per product, the lowest non-NULL price on the latest snapshot that has one."""
    best = F.min(
        F.when(
            F.col("price").isNotNull(),
            F.struct(
                (-F.unix_date("snapshot_date")).alias("recency"),
                F.col("price"),
                F.col("snapshot_date"),
            ),
        )
    )
    return catalog.groupBy("product_id").agg(best.alias("best")).select(
        "product_id", F.col("best.price").alias("price"), F.col("best.snapshot_date").alias("snapshot_date")
    )


def resolve_product_id(names: DataFrame, name: str) -> str | None:
    """The id the reports use for an exact product name, or None when no row carries it."""
    row = names.where(F.col("product_name") == F.lit(name)).agg(F.min("product_id").alias("id")).first()
    return None if row is None else row["id"]


def with_month_over_month(monthly: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Add revenue and the symmetric change against the previous month present."""
    order = Window.partitionBy(*partition_cols).orderBy("transaction_year", "transaction_month")
    sale = F.round(F.col("total_items_sold") * F.col("price"), 2)
    return monthly.withColumn("total_sale", sale).withColumn(
        "percentage_difference",
        symmetric_pct_difference(F.col("total_sale"), F.lag("total_sale").over(order)),
    )


REPORT_COLUMNS = [f.name for f in SALES_REPORT.fields]


def mom_sales_report(
    transactions: DataFrame,
    names: DataFrame,
    catalog: DataFrame,
    name: str,
    lo: DateLike = DEFAULT_LO,
    hi: DateLike = DEFAULT_HI,
) -> DataFrame:
    """Return-adjusted monthly units, revenue and percentage change for one product name.

    An unknown name gives an empty report.
    """
    spark = transactions.sparkSession
    product_id = resolve_product_id(names, name)
    if product_id is None:
        return spark.createDataFrame([], SALES_REPORT)
    units = sale_units(transactions, lo, hi, product_id=product_id)
    monthly = monthly_net_units(ledger_entries(units))
    # Filtered to one product, the price table has at most one row.
    price = product_price_lookup(catalog.where(F.col("product_id") == F.lit(product_id)))
    report = with_month_over_month(monthly.join(F.broadcast(price), "product_id", "left"), ["product_id"])
    return report.select(*REPORT_COLUMNS)


def mom_sales_report_all_products(
    transactions: DataFrame,
    names: DataFrame,
    catalog: DataFrame,
    lo: DateLike = DEFAULT_LO,
    hi: DateLike = DEFAULT_HI,
) -> DataFrame:
    """The month-over-month report of every named product, each compared with its own previous month."""
    lookup = broadcast_if_small(product_id_lookup(names).select("product_name", "product_id"))
    prices = broadcast_if_small(product_price_lookup(catalog).select("product_id", "price"))
    units = sale_units(transactions, lo, hi).join(lookup.select("product_id").distinct(), "product_id", "left_semi")
    monthly = monthly_net_units(ledger_entries(units))
    named = monthly.join(lookup, "product_id").join(prices, "product_id", "left")
    report = with_month_over_month(named, ["product_name"])
    return report.select("product_name", "product_id", *REPORT_COLUMNS)


def top_products_by_month(monthly: DataFrame, k: int = 10) -> DataFrame:
    """Each month's products ranked by net units; ties at the boundary are all kept."""
    order = Window.partitionBy("transaction_year", "transaction_month").orderBy(F.desc("total_items_sold"))
    return (
        monthly.withColumn("rank", F.rank().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("transaction_year", "transaction_month", "product_id", "total_items_sold", "rank")
    )


def revenue_at_day_price(transactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly units bought per product, each valued at the catalog price that held on its day.

    A price holds from its snapshot day until the day before the product's
    next priced snapshot; the lowest price of a day counts. Units and prices
    are first reduced to one row per product and day, so following a
    product's prices through time never takes more rows than it has days.
    """
    units = (
        transactions.where(F.col("transaction_type") == "purchase")
        .select(F.explode("items").alias("product_id"), "utc_date")
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id", "utc_date")
        .agg(F.count(F.lit(1)).alias("units"))
    )
    prices = (
        catalog.where(F.col("price").isNotNull() & ~F.isnan("price"))
        .groupBy("product_id", F.col("snapshot_date").alias("utc_date"))
        .agg(F.min("price").alias("price"))
    )
    # The frame holds all rows of the current day, so a price counts from its own day on.
    until_day = Window.partitionBy("product_id").orderBy("utc_date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    valued = units.unionByName(prices, allowMissingColumns=True).select(
        "product_id", "utc_date", "units", F.last("price", ignorenulls=True).over(until_day).alias("price")
    )
    return (
        valued.where(F.col("units").isNotNull())
        .groupBy("product_id", F.year("utc_date").alias("year"), F.month("utc_date").alias("month"))
        .agg(
            F.sum("units").alias("units_bought"),
            F.sum(F.when(F.col("price").isNull(), F.col("units")).otherwise(0)).alias("unpriced_units"),
            F.sum(F.col("units") * F.col("price")).alias("revenue"),
        )
    )
