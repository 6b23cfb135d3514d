"""Building blocks, label summaries, calendars and domain reports against reference SQL."""

from __future__ import annotations

import pytest

from shopmart.plans import jobs
from tests.helpers import assert_same_rows

CASES = {
    "order_totals": (jobs.order_totals, jobs.ORDER_TOTALS_SQL),
    "customer_order_stats": (jobs.customer_order_stats, jobs.CUSTOMER_ORDER_STATS_SQL),
    "product_sales": (jobs.product_sales, jobs.PRODUCT_SALES_SQL),
    "order_value_tier": (jobs.order_value_tier, jobs.ORDER_VALUE_TIER_SQL),
    "customer_segment": (jobs.customer_segment, jobs.CUSTOMER_SEGMENT_SQL),
    "activity_status": (jobs.activity_status, jobs.ACTIVITY_STATUS_SQL),
    "product_performance": (jobs.product_performance, jobs.PRODUCT_PERFORMANCE_SQL),
    "order_date_calendar": (jobs.order_date_calendar, jobs.ORDER_DATE_CALENDAR_SQL),
    "shipping_mix_by_month": (jobs.shipping_mix_by_month, jobs.SHIPPING_MIX_BY_MONTH_SQL),
    "repeat_purchase_interval": (jobs.repeat_purchase_interval, jobs.REPEAT_PURCHASE_INTERVAL_SQL),
    "build_marts": (jobs.build_marts, jobs.BUILD_MARTS_SQL),
    "supplier_performance": (jobs.supplier_performance, jobs.SUPPLIER_PERFORMANCE_SQL),
    "monthly_refund_rate": (jobs.monthly_refund_rate, jobs.MONTHLY_REFUND_RATE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert assert_same_rows(job(spark, data_dir), sql, data_dir) > 0


def test_interval_buckets_cover_every_gap():
    from shopmart.operators.reports import INTERVAL_BUCKETS

    lows = [b[2] for b in INTERVAL_BUCKETS]
    highs = [b[3] for b in INTERVAL_BUCKETS]
    assert lows[0] == 0 and highs[-1] is None
    assert all(h + 1 == low for h, low in zip(highs[:-1], lows[1:]))
