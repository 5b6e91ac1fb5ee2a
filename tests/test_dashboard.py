"""Dashboard panels, cohorts and quality audits against their reference SQL on the odd tables
(nulls, repeated rows, repeated keys, unknown references)."""

from __future__ import annotations

import pytest
from comparison import assert_matches_sql

from shoplytics.operators import analytics_sql as asql
from shoplytics.operators import quality_sql as qsql
from shoplytics.plans import dashboard as dash
from shoplytics.plans import quality as qual

CASES = [
    ("filter_orders", dash.filter_orders, asql.FILTER_ORDERS_SQL),
    ("filter_items", dash.filter_items, asql.FILTER_ITEMS_SQL),
    ("kpi_summary", dash.kpi_summary, asql.KPI_SUMMARY_SQL),
    ("monthly_revenue", dash.monthly_revenue, asql.MONTHLY_REVENUE_SQL),
    ("revenue_by_category", dash.revenue_by_category, asql.REVENUE_BY_CATEGORY_SQL),
    ("revenue_by_product", dash.revenue_by_product, asql.REVENUE_BY_PRODUCT_SQL),
    ("top_products", dash.top_products, asql.TOP_PRODUCTS_SQL),
    ("revenue_by_payment", dash.revenue_by_payment, asql.REVENUE_BY_PAYMENT_SQL),
    ("revenue_by_state", dash.revenue_by_state, asql.REVENUE_BY_STATE_SQL),
    ("monthly_category_revenue", dash.monthly_category_revenue, asql.MONTHLY_CATEGORY_REVENUE_SQL),
    ("monthly_units_by_category", dash.monthly_units_by_category, asql.MONTHLY_UNITS_BY_CATEGORY_SQL),
    ("daily_revenue", dash.daily_revenue, asql.DAILY_REVENUE_SQL),
    ("status_mix_by_month", dash.status_mix_by_month, asql.STATUS_MIX_BY_MONTH_SQL),
    ("return_rate_by_category", dash.return_rate_by_category, asql.RETURN_RATE_BY_CATEGORY_SQL),
    ("customer_value_summary", dash.customer_value_summary, asql.CUSTOMER_VALUE_SUMMARY_SQL),
    ("top_customers", dash.top_customers, asql.TOP_CUSTOMERS_SQL),
    ("product_profitability", dash.product_profitability, asql.PRODUCT_PROFITABILITY_SQL),
    ("basket_size_distribution", dash.basket_size_distribution, asql.BASKET_SIZE_DISTRIBUTION_SQL),
    ("new_vs_returning_customers", dash.new_vs_returning_customers, asql.NEW_VS_RETURNING_CUSTOMERS_SQL),
    ("rolling_three_month_revenue", dash.rolling_three_month_revenue, asql.ROLLING_THREE_MONTH_REVENUE_SQL),
    ("payment_mix_by_month", dash.payment_mix_by_month, asql.PAYMENT_MIX_BY_MONTH_SQL),
    ("price_deviation_lines", dash.price_deviation_lines, asql.PRICE_DEVIATION_LINES_SQL),
    ("discount_impact", dash.discount_impact, asql.DISCOUNT_IMPACT_SQL),
    ("null_group_keys", dash.null_group_keys, asql.NULL_GROUP_KEYS_SQL),
    ("frequently_bought_together", dash.frequently_bought_together, asql.FREQUENTLY_BOUGHT_TOGETHER_SQL),
    ("cohort_assignments", dash.cohort_assignments, asql.COHORT_ASSIGNMENTS_SQL),
    ("cohort_activity", dash.cohort_activity, asql.COHORT_ACTIVITY_SQL),
    ("cohort_matrix", dash.cohort_matrix, asql.COHORT_MATRIX_SQL),
    ("cohort_retention", dash.cohort_retention, asql.COHORT_RETENTION_SQL),
    ("latest_cohort_retention", dash.latest_cohort_retention, asql.LATEST_COHORT_RETENTION_SQL),
    ("repeat_purchase_rate", dash.repeat_purchase_rate, asql.REPEAT_PURCHASE_RATE_SQL),
    ("signup_cohort_sizes", dash.signup_cohort_sizes, asql.SIGNUP_COHORT_SIZES_SQL),
    ("state_monthly_kpis", dash.state_monthly_kpis, asql.STATE_MONTHLY_KPIS_SQL),
    ("category_margin_by_month", dash.category_margin_by_month, asql.CATEGORY_MARGIN_BY_MONTH_SQL),
    ("payment_method_return_rate", dash.payment_method_return_rate, asql.PAYMENT_METHOD_RETURN_RATE_SQL),
    ("cohort_revenue_retention", dash.cohort_revenue_retention, asql.COHORT_REVENUE_RETENTION_SQL),
    ("customer_first_order_lag", dash.customer_first_order_lag, asql.CUSTOMER_FIRST_ORDER_LAG_SQL),
    ("quality_report", qual.quality_report, qsql.QUALITY_REPORT_SQL),
    ("quality_summary", qual.quality_summary, qsql.QUALITY_SUMMARY_SQL),
    ("invalid_emails", qual.invalid_emails, qsql.INVALID_EMAILS_SQL),
    ("orphan_foreign_keys", qual.orphan_foreign_keys, qsql.ORPHAN_FOREIGN_KEYS_SQL),
    ("duplicate_keys", qual.duplicate_keys, qsql.DUPLICATE_KEYS_SQL),
    ("order_status_changes", qual.order_status_changes, qsql.ORDER_STATUS_CHANGES_SQL),
    ("orders_without_lines", qual.orders_without_lines, qsql.ORDERS_WITHOUT_LINES_SQL),
    ("raw_table_profile", qual.raw_table_profile, qsql.RAW_TABLE_PROFILE_SQL),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, odd_dir, odd_star, name, job, reference):
    assert_matches_sql(job(spark, odd_dir), reference, odd_dir, odd_star, name)
