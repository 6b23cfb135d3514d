"""Physical plans: no Python rows, no Cartesian products, pruned and filtered scans."""

from __future__ import annotations

import pytest

from shopmart.plans import jobs

LAZY_JOBS = [
    "stg_customers", "stg_products", "stg_orders", "stg_order_items", "int_orders_enriched",
    "int_customer_orders", "dim_customers", "dim_products", "rpt_customer_segments",
    "rpt_category_performance", "cohort_retention", "payment_reconciliation", "check_unique",
    "check_not_null", "check_accepted_values", "check_positive_value", "check_row_count_between",
    "recent_rows", "column_values", "surrogate_key", "payments_in_dollars", "date_range",
    "approx_product_reach", "approx_monthly_buyers", "approx_order_value_quantiles",
    "customer_history_as_of", "incremental_skipped_rows", "order_totals", "customer_order_stats",
    "product_sales", "order_value_tier", "customer_segment", "activity_status", "product_performance",
    "order_date_calendar", "shipping_mix_by_month", "repeat_purchase_interval",
    "fct_orders", "check_relationships", "orders_country_at_order_time", "conversion_funnel",
    "event_sessions", "monthly_revenue_by_country", "daily_sales_calendar",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_rows_or_cartesian_products(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(jobs.check_positive_value(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<quantity:bigint>" in plan or "struct<quantity:bigint>" in plan
    enriched = _plan(jobs.int_orders_enriched(spark, f"{data_root}/sf0.001"))
    assert "product_id" not in enriched.split("raw_order_items")[1].split("\n")[0]


def test_development_filter_reaches_the_scan(spark, data_root):
    df = jobs.recent_rows(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date," in plan


def test_forecast_is_the_only_python_step(spark, data_root):
    from shopmart.operators import learning
    from shopmart.plans.models import models_from_dir

    m = models_from_dir(spark, f"{data_root}/sf0.001")
    weekly = learning.weekly_category_units(m.stg_order_items, m.stg_orders, m.stg_products)
    assert not [f for f in FORBIDDEN if f in _plan(weekly)]
    assert "FlatMapGroupsInPandas" in _plan(learning.category_demand_forecast(weekly))
