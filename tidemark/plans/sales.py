"""Sales jobs over a folder of exported tables (``<dir>/<table>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import sales
from tidemark.sources.tables import read_source

DEFAULT_PRODUCT = "canteen"


def mom_sales_report(
    spark: SparkSession,
    source_dir: str,
    name: str = DEFAULT_PRODUCT,
    lo: str = sales.DEFAULT_LO,
    hi: str = sales.DEFAULT_HI,
) -> DataFrame:
    """Month-over-month report of one product name over ``[lo, hi]``."""
    return sales.mom_sales_report(
        read_source(spark, source_dir, "shop_transactions"),
        read_source(spark, source_dir, "product_names"),
        read_source(spark, source_dir, "product_catalog"),
        name,
        lo,
        hi,
    )


def mom_sales_report_all_products(
    spark: SparkSession, source_dir: str, lo: str = sales.DEFAULT_LO, hi: str = sales.DEFAULT_HI
) -> DataFrame:
    """Month-over-month report of every named product in one run."""
    return sales.mom_sales_report_all_products(
        read_source(spark, source_dir, "shop_transactions"),
        read_source(spark, source_dir, "product_names"),
        read_source(spark, source_dir, "product_catalog"),
        lo,
        hi,
    )


def _units(spark: SparkSession, source_dir: str, lo: str, hi: str) -> DataFrame:
    return sales.sale_units(read_source(spark, source_dir, "shop_transactions"), lo, hi)


def return_asof_match(
    spark: SparkSession, source_dir: str, lo: str = sales.DEFAULT_LO, hi: str = sales.DEFAULT_HI
) -> DataFrame:
    """Each customer's return days matched to their latest earlier purchase day, per product."""
    return sales.return_asof_match(_units(spark, source_dir, lo, hi))


def purchases_without_return(
    spark: SparkSession, source_dir: str, lo: str = sales.DEFAULT_LO, hi: str = sales.DEFAULT_HI
) -> DataFrame:
    """Purchased units of customers with no return of that product in the window."""
    return sales.purchases_without_return(_units(spark, source_dir, lo, hi))


def signed_unit_ledger(
    spark: SparkSession, source_dir: str, lo: str = sales.DEFAULT_LO, hi: str = sales.DEFAULT_HI
) -> DataFrame:
    """The +1 / 0 / -1 unit ledger of every product."""
    return sales.signed_unit_ledger(_units(spark, source_dir, lo, hi))


def monthly_net_units(
    spark: SparkSession, source_dir: str, lo: str = sales.DEFAULT_LO, hi: str = sales.DEFAULT_HI
) -> DataFrame:
    """Return-adjusted net units per product and month."""
    return sales.monthly_net_units(sales.ledger_entries(_units(spark, source_dir, lo, hi)))


def top_products_by_month(
    spark: SparkSession, source_dir: str, lo: str = sales.DEFAULT_LO, hi: str = sales.DEFAULT_HI, k: int = 10
) -> DataFrame:
    """Each month's k best-selling products by net units."""
    return sales.top_products_by_month(monthly_net_units(spark, source_dir, lo, hi), k)


def product_id_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product id used for each product name."""
    return sales.product_id_lookup(read_source(spark, source_dir, "product_names"))


def product_price_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The unit price used for each product."""
    return sales.product_price_lookup(read_source(spark, source_dir, "product_catalog"))


def explode_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit-level fact table of every transaction row."""
    return sales.explode_items(read_source(spark, source_dir, "shop_transactions"))


def revenue_at_day_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly purchase revenue per product, each unit at the price that held on its day."""
    return sales.revenue_at_day_price(
        read_source(spark, source_dir, "shop_transactions"), read_source(spark, source_dir, "product_catalog")
    )


# Reference SQL (DuckDB, over views named after the source tables) stating
# what each sales job returns with its default parameters. Return matching is
# written here as a range join, independently of the window form above.
SALE_UNITS_SQL = """
units AS (
    SELECT order_id, email, transaction_type, utc_date, unnest(items) AS product_id
    FROM shop_transactions
    WHERE utc_date BETWEEN DATE '2020-03-01' AND DATE '2023-03-31'
      AND transaction_type IN ('purchase', 'return')
),
purchases AS (SELECT * FROM units WHERE transaction_type = 'purchase'),
return_days AS (
    SELECT DISTINCT product_id, email, utc_date AS return_utc_date
    FROM units WHERE transaction_type = 'return'
),
matched AS (
    SELECT r.product_id, r.email, r.return_utc_date, max(p.utc_date) AS purchase_utc_date
    FROM return_days r
    LEFT JOIN purchases p
      ON p.product_id = r.product_id AND p.email = r.email AND p.utc_date <= r.return_utc_date
    GROUP BY r.product_id, r.email, r.return_utc_date
),
kept AS (
    SELECT p.product_id, p.email, p.order_id, p.utc_date FROM purchases p
    WHERE NOT EXISTS (
        SELECT 1 FROM return_days r WHERE r.product_id = p.product_id AND r.email = p.email)
),
ledger AS (
    SELECT product_id, email, utc_date AS transaction_date, 1 AS item_count FROM kept
    UNION ALL
    SELECT product_id, email, coalesce(purchase_utc_date, return_utc_date),
           CASE WHEN purchase_utc_date IS NULL THEN -1 ELSE 0 END
    FROM matched
),
monthly AS (
    SELECT product_id, CAST(year(transaction_date) AS INTEGER) AS transaction_year,
           CAST(month(transaction_date) AS INTEGER) AS transaction_month,
           CAST(sum(item_count) AS BIGINT) AS total_items_sold
    FROM ledger GROUP BY ALL
),
name_ids AS (
    SELECT product_name, min(product_id) AS product_id, count(*) AS id_count
    FROM product_names WHERE product_name IS NOT NULL GROUP BY product_name
),
prices AS (
    SELECT c.product_id, min(c.price) AS price, c.snapshot_date
    FROM product_catalog c
    JOIN (SELECT product_id, max(snapshot_date) AS d FROM product_catalog
          WHERE price IS NOT NULL GROUP BY product_id) l
      ON l.product_id = c.product_id AND l.d = c.snapshot_date
    WHERE c.price IS NOT NULL
    GROUP BY c.product_id, c.snapshot_date
)
"""

# Spark rounds the shortest decimal text of a double half-up; casting to a
# wide decimal first reproduces that in DuckDB.
_ROUND2 = "CAST(round(CAST({x} AS DECIMAL(38, 12)), 2) AS DOUBLE)"

MOM_SALES_REPORT_SQL = (
    "WITH "
    + SALE_UNITS_SQL
    + """,
report AS (
    SELECT m.transaction_year, m.transaction_month, m.total_items_sold,
           """ + _ROUND2.format(x="m.total_items_sold * p.price") + """ AS total_sale
    FROM monthly m
    LEFT JOIN prices p ON p.product_id = m.product_id
    WHERE m.product_id = (SELECT product_id FROM name_ids WHERE product_name = 'canteen')
)
SELECT transaction_year, transaction_month, total_items_sold, total_sale,
       CAST(""" + _ROUND2.format(
        x="(total_sale - prev) / nullif((total_sale + prev) / 2, 0)"
    ) + """ * 100 AS VARCHAR) AS percentage_difference
FROM (SELECT *, lag(total_sale) OVER (ORDER BY transaction_year, transaction_month) AS prev FROM report)
"""
)

MOM_SALES_REPORT_ALL_PRODUCTS_SQL = (
    "WITH "
    + SALE_UNITS_SQL
    + """,
report AS (
    SELECT n.product_name, n.product_id, m.transaction_year, m.transaction_month, m.total_items_sold,
           """ + _ROUND2.format(x="m.total_items_sold * p.price") + """ AS total_sale
    FROM monthly m
    JOIN name_ids n ON n.product_id = m.product_id
    LEFT JOIN prices p ON p.product_id = m.product_id
)
SELECT product_name, product_id, transaction_year, transaction_month, total_items_sold, total_sale,
       CAST(""" + _ROUND2.format(
        x="(total_sale - prev) / nullif((total_sale + prev) / 2, 0)"
    ) + """ * 100 AS VARCHAR) AS percentage_difference
FROM (SELECT *, lag(total_sale) OVER (PARTITION BY product_name
                                      ORDER BY transaction_year, transaction_month) AS prev
      FROM report)
"""
)

RETURN_ASOF_MATCH_SQL = "WITH " + SALE_UNITS_SQL + " SELECT product_id, email, return_utc_date, purchase_utc_date FROM matched"

PURCHASES_WITHOUT_RETURN_SQL = "WITH " + SALE_UNITS_SQL + " SELECT product_id, email, order_id, utc_date FROM kept"

SIGNED_UNIT_LEDGER_SQL = (
    "WITH " + SALE_UNITS_SQL + " SELECT product_id, email, transaction_date, CAST(item_count AS INTEGER) AS item_count FROM ledger"
)

MONTHLY_NET_UNITS_SQL = "WITH " + SALE_UNITS_SQL + " SELECT * FROM monthly"

TOP_PRODUCTS_BY_MONTH_SQL = (
    "WITH "
    + SALE_UNITS_SQL
    + """
SELECT transaction_year, transaction_month, product_id, total_items_sold, rank FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY transaction_year, transaction_month
                                ORDER BY total_items_sold DESC) AS INTEGER) AS rank
    FROM monthly) WHERE rank <= 10
"""
)

PRODUCT_ID_LOOKUP_SQL = "WITH " + SALE_UNITS_SQL + " SELECT product_name, product_id, id_count FROM name_ids"

PRODUCT_PRICE_LOOKUP_SQL = (
    "WITH "
    + SALE_UNITS_SQL
    + """
SELECT d.product_id, p.price, p.snapshot_date
FROM (SELECT DISTINCT product_id FROM product_catalog) d
LEFT JOIN prices p ON p.product_id = d.product_id
"""
)

EXPLODE_ITEMS_SQL = """
SELECT order_id, email, transaction_type, utc_date,
       items[i] AS product_id, CAST(i AS INTEGER) AS position
FROM (SELECT *, generate_subscripts(items, 1) AS i FROM shop_transactions)
"""

REVENUE_AT_DAY_PRICE_SQL = """
WITH u AS (SELECT utc_date, unnest(items) AS product_id FROM shop_transactions WHERE transaction_type = 'purchase'),
p AS (SELECT product_id, snapshot_date, min(price) AS price FROM product_catalog
      WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY ALL)
SELECT u.product_id, CAST(year(utc_date) AS INTEGER) AS year, CAST(month(utc_date) AS INTEGER) AS month,
       count(*) AS units_bought, count(*) - count(price) AS unpriced_units, sum(price) AS revenue
FROM u ASOF LEFT JOIN p ON u.product_id = p.product_id AND u.utc_date >= p.snapshot_date
WHERE u.product_id IS NOT NULL
GROUP BY u.product_id, year(utc_date), month(utc_date)
"""
