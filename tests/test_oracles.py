"""Every job with reference SQL gives the same rows as DuckDB on the sf0.01 snapshot."""

from __future__ import annotations

import pytest

from shoplake.plans import analytics, checks, processed, product_history, profiles, raw, reports, restore, seed, serving, warehouse
from shoplake.plans import reference_sql as ref
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "customer_profile": (profiles.customer_profile_job, ref.CUSTOMERS_IN_THE_ROUND),
    "fact_loss_audit": (profiles.fact_loss_audit_job, ref.LINES_LOST_BY_STEP),
    "restore_source_database": (restore.restore_source_database_job, ref.RESTORED_ROWS),
    "bought_together": (profiles.bought_together_job, ref.PRODUCT_COMPANIONS),
    "dim_products_history": (product_history.products_history_job, ref.PRODUCT_VERSIONS),
    "coupon_usage_summary": (analytics.coupon_usage_summary_job, ref.COUPON_USAGE_BY_TYPE),
    "seed_coupon_load": (seed.seed_coupon_load_job, ref.COUPON_SEED_VIOLATIONS),
    "check_not_null": (checks.check_not_null_job, ref.NULL_COUNTS),
    "check_types": (checks.check_types_job, ref.TYPE_VIOLATIONS),
    "category_tree_paths": (analytics.category_tree_paths_job, ref.CATEGORY_PATHS),
    "check_primary_key": (checks.check_primary_key_job, ref.REPEATED_KEYS),
    "check_foreign_key": (checks.check_foreign_key_job, ref.MISSING_REFERENCES),
    "load_all_or_nothing": (seed.load_all_or_nothing_job, ref.PRODUCT_BATCH_OUTCOME),
    "location_key_collisions": (checks.location_key_collisions_job, ref.SHARED_LOCATION_KEYS),
    "review_rating_summary": (analytics.review_rating_summary_job, ref.REVIEW_RATINGS_PER_PRODUCT),
    "support_ticket_summary": (analytics.support_ticket_summary_job, ref.SUPPORT_LOAD_PER_ISSUE_AND_MONTH),
    "shipment_carrier_summary": (analytics.shipment_carrier_summary_job, ref.CARRIER_PERFORMANCE),
    "vendor_finance_summary": (analytics.vendor_finance_summary_job, ref.VENDOR_FINANCE_BY_TYPE),
    "category_rollup_revenue": (analytics.category_rollup_revenue_job, ref.CATEGORY_SUBTREE_REVENUE),
    "late_order_lines": (analytics.late_order_lines_job, ref.LINES_ON_A_LATER_DAY),
    "clean_nulls": (processed.clean_nulls_job, ref.CUSTOMERS_WITH_MISSING),
    "clean_duplicates": (processed.clean_duplicates_job, ref.LATEST_ORDER_VERSIONS),
    "clean_invalid": (processed.clean_invalid_job, ref.ORDER_LINES_WITH_REASONS),
    "processed_orders": (processed.processed_orders_job, ref.PROCESSED_ORDERS),
    "processed_order_details": (processed.processed_order_details_job, ref.PROCESSED_ORDER_LINES),
    "processed_customers": (processed.processed_customers_job, ref.PROCESSED_CUSTOMERS),
    "processed_products": (processed.processed_products_job, ref.PROCESSED_PRODUCTS),
    "processed_loyalty_program": (processed.processed_loyalty_program_job, ref.PROCESSED_LOYALTY),
    "processed_shipments": (processed.processed_shipments_job, ref.PROCESSED_SHIPMENTS),
    "processed_layer": (processed.processed_layer_job, ref.PROCESSED_LAYER_COUNTS),
    "processed_categories": (processed.processed_categories_job, ref.PROCESSED_CATEGORIES),
    "processed_vendors": (processed.processed_vendors_job, ref.PROCESSED_VENDORS),
    "processed_product_review": (processed.processed_product_review_job, ref.PROCESSED_REVIEWS),
    "processed_customer_support": (processed.processed_customer_support_job, ref.PROCESSED_TICKETS),
    "raw_categories": (raw.raw_categories_job, ref.RAW_CATEGORIES),
    "raw_customers": (raw.raw_customers_job, ref.RAW_CUSTOMERS),
    "raw_loyalty_program": (raw.raw_loyalty_program_job, ref.RAW_LOYALTY),
    "raw_products": (raw.raw_products_job, ref.RAW_PRODUCTS),
    "raw_vendors": (raw.raw_vendors_job, ref.RAW_VENDORS),
    "raw_orders": (raw.raw_orders_job, ref.RAW_ORDERS),
    "raw_order_details": (raw.raw_order_details_job, ref.RAW_ORDER_LINES),
    "raw_shipments": (raw.raw_shipments_job, ref.RAW_SHIPMENTS),
    "raw_product_review": (raw.raw_product_review_job, ref.RAW_REVIEWS),
    "raw_customer_support": (raw.raw_customer_support_job, ref.RAW_TICKETS),
    "raw_coupon": (raw.raw_coupon_job, ref.COUPON_TABLE_FROM_SEED),
    "report_sales": (reports.report_sales_job, ref.PAID_SALES_BY_PLACE),
    "report_finance": (reports.report_finance_job, ref.PAID_FINANCE_BY_MONTH_AND_PARENT),
    "report_product": (reports.report_product_job, ref.TOP_PRODUCTS_BY_REVENUE),
    "report_customer": (reports.report_customer_job, ref.PAID_SALES_BY_MEMBERSHIP),
    "report_time": (reports.report_time_job, ref.PAID_SALES_BY_PERIOD),
    "daily_revenue_running": (analytics.daily_revenue_running_job, ref.DAILY_REVENUE_WITH_RUNNING),
    "customer_cohort_retention": (analytics.customer_cohort_retention_job, ref.MONTHLY_COHORT_RETENTION),
    "customer_order_summary": (analytics.customer_order_summary_job, ref.CUSTOMER_PURCHASES),
    "dim_category": (serving.dim_category_job, ref.DIM_CATEGORY),
    "dim_products": (serving.dim_products_job, ref.DIM_PRODUCTS),
    "dim_shipments": (serving.dim_shipments_job, ref.DIM_SHIPMENTS),
    "dim_vendors": (serving.dim_vendors_job, ref.DIM_VENDORS),
    "dim_location": (serving.dim_location_job, ref.DIM_LOCATION),
    "dim_customer": (serving.dim_customer_job, ref.DIM_CUSTOMER),
    "fact_orders": (serving.fact_orders_job, ref.FACT_ORDERS),
    "star_join": (serving.star_join_job, ref.STAR_ROWS),
    "order_total_reconciliation": (analytics.order_total_reconciliation_job, ref.ORDER_TOTAL_MISMATCHES),
    "fact_orders_incremental": (serving.fact_orders_incremental_job, ref.FACT_ORDERS),
    "load_dim_category": (warehouse.load_dim_category_job, ref.LOAD_DIM_CATEGORY),
    "load_dim_customer": (warehouse.load_dim_customer_job, ref.LOAD_DIM_CUSTOMER),
    "load_dim_location": (warehouse.load_dim_location_job, ref.DIM_LOCATION),
    "load_dim_products": (warehouse.load_dim_products_job, ref.LOAD_DIM_PRODUCTS),
    "load_dim_shipments": (warehouse.load_dim_shipments_job, ref.LOAD_DIM_SHIPMENTS),
    "load_dim_vendors": (warehouse.load_dim_vendors_job, ref.DIM_VENDORS),
    "load_fact_orders": (warehouse.load_fact_orders_job, ref.LOAD_FACT_ORDERS),
    "sorted_fact_write": (warehouse.sorted_fact_write_job, ref.LOAD_FACT_ORDERS),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    df = job(spark, sf001)
    columns = df.columns
    assert_same_rows(df.collect(), duckdb_rows(sql, sf001, columns), name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    """The small snapshot with NULLs, repeated rows and repeated keys."""
    odd = f"{data_dir}/odd"
    job, sql = CASES[name]
    df = job(spark, odd)
    assert_same_rows(df.collect(), duckdb_rows(sql, odd, df.columns), name)
