"""Every star-schema job and report against its reference SQL, on clean and dirty data."""

from __future__ import annotations

import pytest

from shopmart.plans import jobs
from tests.helpers import assert_same_rows, schema_of

MONEY20 = "decimal(20,2)"

EXPECTED_SCHEMAS = {
    "stg_customers": [
        ("customer_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
        ("country", "string"), ("customer_created_at", "date"), ("full_name", "string"),
        ("email", "string"),
    ],
    "stg_products": [
        ("product_id", "bigint"), ("product_name", "string"), ("category", "string"),
        ("price", "decimal(10,2)"), ("cost", "decimal(10,2)"), ("profit_margin", "decimal(10,2)"),
        ("supplier_id", "bigint"), ("profit_margin_percent", "double"),
    ],
    "stg_orders": [
        ("order_id", "bigint"), ("customer_id", "bigint"), ("order_date", "date"),
        ("order_status", "string"), ("shipping_method", "string"), ("is_completed", "boolean"),
    ],
    "stg_order_items": [
        ("order_item_id", "bigint"), ("order_id", "bigint"), ("product_id", "bigint"),
        ("quantity", "bigint"), ("unit_price", "decimal(10,2)"), ("discount_percent", "decimal(5,2)"),
        ("gross_amount", "decimal(10,2)"), ("net_amount", "decimal(10,2)"),
        ("discount_amount", "decimal(10,2)"),
    ],
    "int_orders_enriched": [
        ("order_id", "bigint"), ("customer_id", "bigint"), ("order_date", "date"),
        ("order_status", "string"), ("shipping_method", "string"), ("is_completed", "boolean"),
        ("total_line_items", "bigint"), ("total_units", "bigint"), ("gross_total", MONEY20),
        ("total_discount", MONEY20), ("net_total", MONEY20), ("order_value_tier", "string"),
    ],
    "int_customer_orders": [
        ("customer_id", "bigint"), ("full_name", "string"), ("email", "string"),
        ("country", "string"), ("customer_created_at", "date"), ("total_orders", "bigint"),
        ("completed_orders", "bigint"), ("cancelled_orders", "bigint"),
        ("returned_orders", "bigint"), ("lifetime_value", "decimal(30,2)"),
        ("avg_order_value", "double"), ("first_order_date", "date"),
        ("last_order_date", "date"), ("days_since_last_order", "int"),
    ],
    "fct_orders": [
        ("order_id", "bigint"), ("customer_id", "bigint"), ("order_date", "date"),
        ("order_status", "string"), ("shipping_method", "string"), ("is_completed", "boolean"),
        ("order_value_tier", "string"), ("total_line_items", "bigint"), ("total_units", "bigint"),
        ("gross_total", MONEY20), ("total_discount", MONEY20), ("net_total", MONEY20),
        ("customer_segment", "string"), ("customer_country", "string"), ("updated_at", "timestamp"),
    ],
    "dim_products": [
        ("product_id", "bigint"), ("product_name", "string"), ("category", "string"),
        ("price", "decimal(10,2)"), ("cost", "decimal(10,2)"), ("profit_margin", "decimal(10,2)"),
        ("profit_margin_percent", "double"), ("supplier_id", "bigint"), ("times_ordered", "bigint"),
        ("total_units_sold", "bigint"), ("total_revenue", MONEY20), ("performance", "string"),
        ("updated_at", "timestamp"),
    ],
    "rpt_customer_segments": [
        ("customer_segment", "string"), ("activity_status", "string"), ("country", "string"),
        ("customer_count", "bigint"), ("total_ltv", "decimal(38,2)"), ("avg_ltv", "double"),
        ("avg_orders_per_customer", "double"), ("avg_order_value", "double"),
    ],
    "rpt_category_performance": [
        ("category", "string"), ("product_count", "bigint"), ("total_units_sold", "bigint"),
        ("total_revenue", "decimal(30,2)"), ("total_profit", "decimal(38,2)"),
    ],
    "cohort_retention": [
        ("cohort_month", "date"), ("month_offset", "int"), ("cohort_size", "bigint"),
        ("active_customers", "bigint"), ("retention_rate", "double"),
    ],
    "monthly_revenue_by_country": [
        ("order_month", "date"), ("customer_country", "string"), ("completed_orders", "bigint"),
        ("buyers", "bigint"), ("net_revenue", "decimal(30,2)"),
    ],
    "daily_sales_calendar": [
        ("date_day", "date"), ("day_name", "string"), ("is_weekend", "boolean"),
        ("orders", "bigint"), ("completed_orders", "bigint"), ("net_revenue", "decimal(30,2)"),
    ],
    "payment_reconciliation": [
        ("order_id", "bigint"), ("order_status", "string"), ("paid_total", "decimal(28,2)"),
        ("order_net", MONEY20), ("difference", "decimal(29,2)"),
    ],
    "conversion_funnel": [
        ("step_number", "int"), ("step_name", "string"), ("sessions", "bigint"),
        ("rate_from_previous", "double"), ("rate_from_first", "double"),
    ],
    "event_sessions": [
        ("session_id", "string"), ("customer_id", "bigint"), ("session_start", "timestamp_ntz"),
        ("session_end", "timestamp_ntz"), ("events", "bigint"), ("deepest_step", "int"),
    ],
}
EXPECTED_SCHEMAS["dim_customers"] = EXPECTED_SCHEMAS["int_customer_orders"] + [
    ("customer_segment", "string"), ("activity_status", "string"), ("updated_at", "timestamp"),
]

CASES = {
    "stg_customers": (jobs.stg_customers, jobs.STG_CUSTOMERS_SQL),
    "stg_products": (jobs.stg_products, jobs.STG_PRODUCTS_SQL),
    "stg_orders": (jobs.stg_orders, jobs.STG_ORDERS_SQL),
    "stg_order_items": (jobs.stg_order_items, jobs.STG_ORDER_ITEMS_SQL),
    "int_orders_enriched": (jobs.int_orders_enriched, jobs.INT_ORDERS_ENRICHED_SQL),
    "int_customer_orders": (jobs.int_customer_orders, jobs.INT_CUSTOMER_ORDERS_SQL),
    "dim_customers": (jobs.dim_customers, jobs.DIM_CUSTOMERS_SQL),
    "dim_products": (jobs.dim_products, jobs.DIM_PRODUCTS_SQL),
    "fct_orders": (jobs.fct_orders, jobs.FCT_ORDERS_SQL),
    "rpt_customer_segments": (jobs.rpt_customer_segments, jobs.RPT_CUSTOMER_SEGMENTS_SQL),
    "rpt_category_performance": (jobs.rpt_category_performance, jobs.RPT_CATEGORY_PERFORMANCE_SQL),
    "cohort_retention": (jobs.cohort_retention, jobs.COHORT_RETENTION_SQL),
    "monthly_revenue_by_country": (jobs.monthly_revenue_by_country, jobs.MONTHLY_REVENUE_BY_COUNTRY_SQL),
    "daily_sales_calendar": (jobs.daily_sales_calendar, jobs.DAILY_SALES_CALENDAR_SQL),
    "payment_reconciliation": (jobs.payment_reconciliation, jobs.PAYMENT_RECONCILIATION_SQL),
    "conversion_funnel": (jobs.conversion_funnel, jobs.CONVERSION_FUNNEL_SQL),
    "event_sessions": (jobs.event_sessions, jobs.EVENT_SESSIONS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    df = job(spark, data_dir)
    assert schema_of(df) == EXPECTED_SCHEMAS[name]
    ordered = name == "rpt_customer_segments"
    assert assert_same_rows(df, sql, data_dir, ordered=ordered) > 0
