"""Approximate aggregates against exact brute-force answers, within their stated error."""

from __future__ import annotations

import pytest

from shopmart.plans import jobs
from tests.helpers import duck_rows, schema_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_reach_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    df = jobs.approx_product_reach(spark, data_dir)
    assert schema_of(df) == [("product_id", "bigint"), ("lines", "bigint"), ("approx_orders", "double")]
    got = {r.product_id: (r.lines, r.approx_orders) for r in df.collect()}
    _, exact = duck_rows(
        "select product_id, count(*), count(distinct order_id) from raw_order_items "
        "where product_id is not null group by 1",
        data_dir,
    )
    assert len(got) == len(exact)
    for pid, lines, n in exact:
        assert got[pid][0] == lines
        assert abs(got[pid][1] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_buyers_within_two_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    df = jobs.approx_monthly_buyers(spark, data_dir)
    assert schema_of(df) == [("order_month", "date"), ("orders", "bigint"), ("approx_buyers", "double")]
    got = {r.order_month: (r.orders, r.approx_buyers) for r in df.collect()}
    _, exact = duck_rows(
        "select cast(date_trunc('month', order_date) as date), count(*), count(distinct customer_id) "
        "from raw_orders where order_date is not null group by 1",
        data_dir,
    )
    assert len(got) == len(exact)
    for month, orders, n in exact:
        assert got[month][0] == orders
        assert abs(got[month][1] - n) <= 0.02 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_value_quantiles_within_rank_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    df = jobs.approx_order_value_quantiles(spark, data_dir)
    assert schema_of(df) == [
        ("shipping_method", "string"), ("orders", "bigint"), ("p50", "decimal(20,2)"),
        ("p90", "decimal(20,2)"), ("p99", "decimal(20,2)"),
    ]
    _, values = duck_rows(
        f"select shipping_method, net_total from ({jobs.INT_ORDERS_ENRICHED_SQL}) e where is_completed",
        data_dir,
    )
    groups: dict = {}
    for method, net in values:
        groups.setdefault(method, []).append(net)
    rows = df.collect()
    assert len(rows) == len(groups)
    for r in rows:
        sorted_vals = sorted(groups[r.shipping_method])
        n = len(sorted_vals)
        assert r.orders == n
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(sorted_vals) if v == value]
            assert ranks, (q, value)
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1
