"""The whole refresh: exports through bronze and silver to a stored gold report.

Each stage is idempotent (bronze promotions rewrite only their days from
stored and exported rows, silver is rebuilt from bronze, gold is
overwritten), so a run stopped at any point and started again with the same
parameters ends with the same contents as an uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import sales
from tidemark.plans import bronze
from tidemark.plans.gold import refresh_gold_report
from tidemark.plans.ingest import DEFAULT_AS_OF
from tidemark.plans.sales import DEFAULT_PRODUCT, MOM_SALES_REPORT_SQL
from tidemark.plans.silver import refresh_silver
from tidemark.sources.layers import Lake, read_table
from tidemark.sources.tables import PRODUCT_CATALOG, read_source


def refresh_all(
    lake: Lake,
    exports: dict[str, DataFrame],
    names: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    name: str = DEFAULT_PRODUCT,
    lo: str = sales.DEFAULT_LO,
    hi: str = sales.DEFAULT_HI,
) -> DataFrame:
    """Bronze refresh, silver rebuild and gold report; returns the stored report."""
    spark = names.sparkSession
    bronze.refresh_bronze(lake, exports, as_of)
    silver = refresh_silver(lake, bronze.bronze_transactions(spark, lake), as_of)
    catalog = read_table(spark, lake.bronze("product_catalog"), PRODUCT_CATALOG)
    return refresh_gold_report(lake, silver, names, catalog, name, lo, hi)


def end_to_end_refresh(
    spark: SparkSession,
    source_dir: str,
    as_of: str = DEFAULT_AS_OF,
    name: str = DEFAULT_PRODUCT,
    lo: str = sales.DEFAULT_LO,
    hi: str = sales.DEFAULT_HI,
    root: str | None = None,
) -> DataFrame:
    """Take the exports through every layer to the stored report of one product."""
    lake = bronze.seeded_lake(spark, "end-to-end", source_dir, root=root)
    return refresh_all(lake, bronze.exports(spark, source_dir), read_source(spark, source_dir, "product_names"),
                       as_of, name, lo, hi)


# Reference SQL: with the default parameters the report window ends before
# the first day the promotion rewrites, so the stored report equals the
# report computed directly from the exports.
END_TO_END_REFRESH_SQL = MOM_SALES_REPORT_SQL
