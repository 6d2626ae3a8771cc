"""Every job without day-partitioned output equals its reference SQL on the small and the odd table sets."""

import pytest

from oracle import assert_same_rows, data_dir
from tidemark.plans import customers, gold, ingest, quality, sales, silver, traffic

JOBS = {
    sales: [
        "mom_sales_report", "mom_sales_report_all_products", "return_asof_match", "purchases_without_return",
        "signed_unit_ledger", "monthly_net_units", "top_products_by_month", "product_id_lookup",
        "product_price_lookup", "explode_items", "revenue_at_day_price",
    ],
    quality: [
        "null_profile", "duplicate_row_count", "duplicate_keys", "clickstream_quality_report",
        "transaction_quality_report", "schema_drift", "traffic_reconciliation", "basket_consistency_check",
        "dimension_quality_report", "redelivery_comparison",
    ],
    traffic: [
        "daily_traffic_summary", "visit_sessions", "campaign_daily_traffic", "traffic_breakdown_rollup",
        "page_funnel", "heavy_visitors", "clock_skew_report", "visitor_first_touch_campaign",
        "product_view_to_purchase", "page_transitions", "campaign_conversion_report",
    ],
    customers: [
        "customer_cohort_retention", "restatement_audit", "shopper_coverage_check", "product_return_rates",
        "customer_return_profile", "orphan_returns", "segment_monthly_revenue", "basket_pair_counts",
        "email_identity_conflicts", "late_row_report", "product_price_history", "shopper_dimension_history",
    ],
    gold: ["gold_report_refresh", "gold_report_history"],
    silver: ["customer_master_refresh"],
    ingest: ["high_water_mark", "yearly_load_batches", "stage_increment_load", "dimension_snapshot_load"],
}
CASES = [(m, n) for m, names in JOBS.items() for n in names]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_equals_reference_sql(spark, module, name, tables):
    source = data_dir(tables)
    job = getattr(module, name)
    sql = getattr(module, name.upper() + "_SQL")
    assert_same_rows(job(spark, source), sql, source)
