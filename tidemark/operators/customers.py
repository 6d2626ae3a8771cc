"""Customer, product and dimension analytics over transactions and shopper snapshots.

Customer-level measures are pre-aggregated per email (and month) before any
join, so a bulk buyer holding a large share of rows shrinks to a handful of
rows before data moves between executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import SALE_TYPES, basket_size, month_index, utc_date


def _sale_rows(transactions: DataFrame) -> DataFrame:
    return transactions.where(F.col("transaction_type").isin(*SALE_TYPES))


def customer_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Customers of each first-purchase month active in each later month."""
    active = (
        transactions.where((F.col("transaction_type") == "purchase") & F.col("email").isNotNull())
        .select("email", month_index(F.col("utc_date")).alias("m"))
        .distinct()
    )
    # A customer has at most one row per month, so this window is bounded.
    first = Window.partitionBy("email")
    with_cohort = active.withColumn("cohort", F.min("m").over(first))
    counts = with_cohort.groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = counts.where(F.col("months_since") == 0).select(
        "cohort", F.col("active_customers").alias("cohort_size")
    )
    cohort_month = F.format_string(
        "%04d-%02d", F.floor(F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int")
    )
    return counts.join(sizes, "cohort").select(
        cohort_month.alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        "active_customers",
        "cohort_size",
    )


def restatement_audit(stored: DataFrame, export: DataFrame) -> DataFrame:
    """Orders whose amount differs between rows, with the first and the latest amount.

    Amounts are ranked so that, among rows loaded at the same instant, NaN
    is above every number and NULL below; the first amount is the top-ranked
    amount at the earliest load and the latest amount that at the latest.
    """
    both = stored.unionByName(export).select(
        "order_id", "transaction_type", "loaded_at", F.col("total_purchase_usd").alias("amount")
    )
    versions = both.distinct()
    klass = F.when(F.col("amount").isNull(), 0).when(F.isnan("amount"), 2).otherwise(1)
    number = F.when(klass == 1, F.col("amount")).otherwise(F.lit(0.0))
    ranked = versions.select(
        "order_id", "transaction_type", "loaded_at", "amount", klass.alias("k"), number.alias("v")
    )
    agg = ranked.groupBy("order_id", "transaction_type").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("amount").alias("numbers"),
        F.max(F.col("amount").isNull()).alias("has_null"),
        F.min(F.struct(F.col("loaded_at"), -F.col("k"), -F.col("v"), F.col("amount"))).alias("first"),
        F.max(F.struct(F.col("loaded_at"), F.col("k"), F.col("v"), F.col("amount"))).alias("latest"),
    )
    distinct_amounts = F.col("numbers") + F.when(F.col("has_null"), 1).otherwise(0)
    return agg.where(distinct_amounts >= 2).select(
        "order_id",
        "transaction_type",
        "versions",
        F.col("first.amount").alias("first_amount"),
        F.col("latest.amount").alias("latest_amount"),
    )


def shopper_coverage_check(transactions: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per month, transaction rows and emails with no shopper record."""
    monthly = transactions.groupBy(
        "email", F.year("utc_date").alias("year"), F.month("utc_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("n"))
    known = shoppers.select("email").distinct().withColumn("known", F.lit(True))
    flagged = monthly.join(known, "email", "left")
    has_email = F.col("email").isNotNull()
    unmatched = has_email & F.col("known").isNull()
    return flagged.groupBy("year", "month").agg(
        F.coalesce(F.sum(F.when(has_email, F.col("n"))), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(unmatched, F.col("n"))), F.lit(0)).cast("bigint").alias("unmatched_rows"),
        F.count_if(unmatched).alias("unmatched_emails"),
        F.coalesce(F.sum(F.when(~has_email, F.col("n"))), F.lit(0)).cast("bigint").alias("null_email_rows"),
    )


def product_return_rates(transactions: DataFrame) -> DataFrame:
    """Units bought and returned per product and month, and their ratio."""
    units = _sale_rows(transactions).select("transaction_type", "utc_date", F.explode("items").alias("product_id"))
    rates = units.groupBy("product_id", F.year("utc_date").alias("year"), F.month("utc_date").alias("month")).agg(
        F.count_if(F.col("transaction_type") == "purchase").alias("units_bought"),
        F.count_if(F.col("transaction_type") == "return").alias("units_returned"),
    )
    return rates.withColumn(
        "return_rate", F.try_divide(F.col("units_returned").cast("double"), F.col("units_bought"))
    )


def customer_return_profile(transactions: DataFrame) -> DataFrame:
    """Purchases, returns, units and activity dates of every customer email."""
    is_purchase = F.col("transaction_type") == "purchase"
    is_return = F.col("transaction_type") == "return"
    units = basket_size(F.col("items"))
    return (
        transactions.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(
            F.count_if(is_purchase).alias("purchase_rows"),
            F.count_if(is_return).alias("return_rows"),
            F.coalesce(F.sum(F.when(is_purchase, units)), F.lit(0)).cast("bigint").alias("units_bought"),
            F.coalesce(F.sum(F.when(is_return, units)), F.lit(0)).cast("bigint").alias("units_returned"),
            F.min(F.when(is_purchase, F.col("utc_date"))).alias("first_purchase_date"),
            F.max(F.when(is_purchase, F.col("utc_date"))).alias("last_purchase_date"),
            F.max(F.when(is_return, F.col("utc_date"))).alias("last_return_date"),
        )
    )


def orphan_returns(transactions: DataFrame) -> DataFrame:
    """Returned units that no earlier-or-same-day purchase of the product by the customer explains."""
    units = _sale_rows(transactions).select(
        "order_id", "email", "transaction_type", "utc_date", F.explode("items").alias("product_id")
    )
    first_purchase = (
        units.where(F.col("transaction_type") == "purchase")
        .groupBy("product_id", "email")
        .agg(F.min("utc_date").alias("first_purchase"))
    )
    returns = units.where(F.col("transaction_type") == "return")
    return (
        returns.join(first_purchase, ["product_id", "email"], "left")
        .where(F.col("first_purchase").isNull() | (F.col("first_purchase") > F.col("utc_date")))
        .select("order_id", "email", "product_id", "utc_date")
    )


def latest_segments(shoppers: DataFrame) -> DataFrame:
    """Each shopper's segment on their latest snapshot; the smallest non-NULL one on disagreement."""
    pick = F.min(
        F.struct(
            (-F.unix_date("snapshot_date")).alias("recency"),
            F.col("segment").isNull().alias("missing"),
            F.col("segment"),
        )
    )
    return shoppers.groupBy("email").agg(pick.alias("p")).select("email", F.col("p.segment").alias("segment"))


def segment_monthly_revenue(transactions: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Monthly purchase rows and revenue by the customer's latest shopper segment."""
    amount = F.col("total_purchase_usd")
    monthly = (
        transactions.where(F.col("transaction_type") == "purchase")
        .groupBy("email", F.year("utc_date").alias("year"), F.month("utc_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(~F.isnan(amount), amount)).alias("revenue"),
        )
    )
    with_segment = monthly.join(latest_segments(shoppers), "email", "left")
    return with_segment.groupBy("year", "month", "segment").agg(
        F.sum("n").cast("bigint").alias("purchase_rows"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )


def basket_pair_counts(transactions: DataFrame) -> DataFrame:
    """Purchase baskets holding each unordered pair of different products.

    Each basket's distinct products are sorted, and every product is paired
    with those after it, one row at a time, so that no basket's pairs stand in
    memory together. The counts are combined on the map side before the shuffle.
    """
    products = F.array_sort(F.array_distinct(F.filter("items", lambda x: x.isNotNull())))
    baskets = transactions.where(F.col("transaction_type") == "purchase").select(products.alias("p"))
    firsts = baskets.where(F.size("p") > 1).select("p", F.posexplode("p").alias("i", "product_a"))
    later = F.slice("p", F.col("i") + 2, F.size("p"))
    return (
        firsts.select("product_a", F.explode(later).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )


def email_identity_conflicts(transactions: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Normalized emails (trimmed, lower-cased) written in two or more raw ways across both tables."""
    def spellings(df: DataFrame, source: str) -> DataFrame:
        return (
            df.where(F.col("email").isNotNull())
            .groupBy("email")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("email", F.lit(source).alias("source"), "n")
        )

    raw = spellings(transactions, "t").unionByName(spellings(shoppers, "s"))
    per_spelling = raw.groupBy(F.lower(F.trim("email")).alias("normalized_email"), "email").agg(
        F.coalesce(F.sum(F.when(F.col("source") == "t", F.col("n"))), F.lit(0)).alias("t"),
        F.coalesce(F.sum(F.when(F.col("source") == "s", F.col("n"))), F.lit(0)).alias("s"),
    )
    return (
        per_spelling.groupBy("normalized_email")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("t").cast("bigint").alias("transaction_rows"),
            F.sum("s").cast("bigint").alias("shopper_rows"),
        )
        .where(F.col("variants") >= 2)
    )


def late_row_report(transactions: DataFrame, table_name: str, late_after_days: int = 2) -> DataFrame:
    """Per business day: rows, rows landed more than ``late_after_days`` late, and the worst delay."""
    delay = (F.unix_date(utc_date(F.col("loaded_at"))) - F.unix_date(F.col("utc_date"))).cast("int")
    return transactions.groupBy("utc_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > late_after_days).alias("late_rows"),
        F.max(delay).alias("max_delay_days"),
    ).select(F.lit(table_name).alias("table_name"), "utc_date", "rows", "late_rows", "max_delay_days")


def product_price_history(catalog: DataFrame) -> DataFrame:
    """Validity intervals of each product's price; equal consecutive prices form one version."""
    daily = (
        catalog.where(F.col("price").isNotNull())
        .groupBy("product_id", "snapshot_date")
        .agg(F.min("price").alias("price"))
    )
    # One row per product and snapshot date: the window is bounded by the snapshots.
    order = Window.partitionBy("product_id").orderBy("snapshot_date")
    changed = F.coalesce(F.lag("price").over(order) != F.col("price"), F.lit(True))
    versions = daily.withColumn("version", F.sum(changed.cast("int")).over(order))
    spans = versions.groupBy("product_id", "version").agg(
        F.min("snapshot_date").alias("valid_from"), F.first("price").alias("price")
    )
    by_version = Window.partitionBy("product_id").orderBy("valid_from")
    next_from = F.lead("valid_from").over(by_version)
    return spans.select(
        "product_id",
        "price",
        "valid_from",
        F.date_sub(next_from, 1).alias("valid_to"),
        next_from.isNull().alias("is_current"),
    )


def shopper_dimension_history(shoppers: DataFrame) -> DataFrame:
    """Versions of each shopper's attributes with first and last snapshot seen."""
    return shoppers.groupBy("email", "full_name", "country", "segment", "signup_date").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count_distinct("snapshot_date").alias("snapshots"),
    )


def normalized_email(email: Column) -> Column:
    """An email without outer spaces and in lower case; NULL if nothing is left of it."""
    return F.nullif(F.lower(F.trim(email)), F.lit(""))


def customer_master(shoppers: DataFrame, transactions: DataFrame) -> DataFrame:
    """One record per person, joining the emails that differ only in case or outer spaces.

    Each attribute is decided by itself: the rows of the person's latest
    snapshot vote, under whatever spelling they came, and the smallest value
    present wins. Rows without an email are left out. A person's rows are
    combined where they are read, so a bulk buyer reaches no task whole, and
    all three parts are joined in the partitioning of their own aggregates.
    """
    people = shoppers.withColumn("person", normalized_email(F.col("email"))).where(F.col("person").isNotNull())
    activity = transactions.withColumn("person", normalized_email(F.col("email"))).where(F.col("person").isNotNull())
    spellings = (
        people.select("person", "email").unionByName(activity.select("person", "email"))
        .distinct()
        .groupBy("person")
        .agg(F.count(F.lit(1)).alias("spellings"))
    )
    attributes = ("full_name", "country", "segment", "signup_date")
    per_snapshot = people.groupBy("person", "snapshot_date").agg(*[F.min(a).alias(a) for a in attributes])
    latest = per_snapshot.groupBy("person").agg(F.max_by(F.struct(*attributes), "snapshot_date").alias("latest"))
    orders = (
        activity.where(F.col("transaction_type") == "purchase")
        .groupBy("person", "order_id")
        .agg(F.min("utc_date").alias("first_day"), F.max("utc_date").alias("last_day"))
        .groupBy("person")
        .agg(
            F.count("order_id").alias("purchase_orders"),
            F.min("first_day").alias("first_purchase_date"),
            F.max("last_day").alias("last_purchase_date"),
        )
    )
    return spellings.join(latest, "person", "left").join(orders, "person", "left").select(
        F.col("person").alias("email"),
        "spellings",
        *[F.col(f"latest.{a}").alias(a) for a in attributes],
        F.coalesce("purchase_orders", F.lit(0)).cast("bigint").alias("purchase_orders"),
        "first_purchase_date",
        "last_purchase_date",
    )
