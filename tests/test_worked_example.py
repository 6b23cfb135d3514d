"""A small shop worked out by hand, through every mart.

The orders, products and customers restate published example data of a shop.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from shopmart.operators.calendar import dim_dates
from shopmart.operators.reports import rpt_customer_segments
from shopmart.plans.models import Models
from shopmart.sources.schemas import RAW_SCHEMAS

AS_OF = dt.date(2024, 3, 1)

# order | customer | day of 2024 | status | lines as product×quantity@discount percent
# | units | gross | discount | net | tier
ORDERS = """
1001 | 1 | 01-05 | completed | 101×2, 102×1@10 | 3 | 149.97 | 9.00 | 140.97 | high
1002 | 2 | 01-06 | completed | 103×1, 106×1@5 | 2 | 129.98 | 4.00 | 125.98 | high
1003 | 1 | 01-10 | completed | 104×2 | 2 | 79.98 | 0.00 | 79.98 | medium
1004 | 3 | 01-12 | completed | 101×1, 105×3@15 | 4 | 104.96 | 11.25 | 93.71 | medium
1005 | 4 | 01-15 | completed | 107×1, 108×5@20 | 6 | 99.94 | 12.99 | 86.95 | medium
1006 | 5 | 01-18 | cancelled | 109×2 | 2 | 59.98 | 0.00 | 59.98 | medium
1007 | 2 | 01-20 | completed | 102×1, 110×2@10 | 3 | 129.97 | 4.00 | 125.97 | high
1008 | 6 | 01-22 | completed | 101×1@5 | 1 | 29.99 | 1.50 | 28.49 | low
1009 | 7 | 01-25 | completed | 103×2, 106×1 | 3 | 179.97 | 0.00 | 179.97 | high
1010 | 3 | 01-28 | pending | 104×1 | 1 | 39.99 | 0.00 | 39.99 | low
1011 | 8 | 02-01 | completed | 105×2 | 2 | 49.98 | 0.00 | 49.98 | low
1012 | 9 | 02-05 | completed | 107×1@10 | 1 | 34.99 | 3.50 | 31.49 | low
1013 | 1 | 02-08 | completed | 108×3, 109×1@5 | 4 | 68.96 | 1.50 | 67.46 | medium
1014 | 10 | 02-10 | completed | 110×4 | 4 | 79.96 | 0.00 | 79.96 | medium
1015 | 4 | 02-12 | returned | 102×1 | 1 | 89.99 | 0.00 | 89.99 | medium
"""
# product | category | price | cost | margin | margin % | times ordered | units | revenue | performance
PRODUCTS = """
101 | Electronics | 29.99 | 12.00 | 17.99 | 59.99 | 3 | 4 | 118.46 | Good Performer
102 | Electronics | 89.99 | 45.00 | 44.99 | 49.99 | 3 | 3 | 260.97 | Top Performer
103 | Electronics | 49.99 | 22.00 | 27.99 | 55.99 | 2 | 3 | 149.97 | Good Performer
104 | Accessories | 39.99 | 18.00 | 21.99 | 54.99 | 2 | 3 | 119.97 | Good Performer
105 | Accessories | 24.99 | 10.00 | 14.99 | 59.98 | 2 | 5 | 113.70 | Good Performer
106 | Electronics | 79.99 | 35.00 | 44.99 | 56.24 | 2 | 2 | 155.98 | Good Performer
107 | Office | 34.99 | 15.00 | 19.99 | 57.13 | 2 | 2 | 66.48 | Low Performer
108 | Office | 12.99 | 5.00 | 7.99 | 61.51 | 2 | 8 | 90.93 | Low Performer
109 | Electronics | 29.99 | 14.00 | 15.99 | 53.32 | 2 | 3 | 88.47 | Low Performer
110 | Accessories | 19.99 | 8.00 | 11.99 | 59.98 | 2 | 6 | 115.94 | Good Performer
"""
# customer | country | orders | completed | lifetime value | average order value | days since last | segment | activity
CUSTOMERS = """
1 | Canada | 3 | 3 | 288.41 | 96.136667 | 22 | VIP | Active
2 | Canada | 2 | 2 | 251.95 | 125.975 | 41 | Regular | At Risk
3 | USA | 2 | 1 | 93.71 | 46.855 | 33 | Prospect | At Risk
4 | UK | 2 | 1 | 86.95 | 43.475 | 18 | Prospect | Active
5 | Germany | 1 | 0 | 0.00 | 0 | 43 | New | At Risk
6 | USA | 1 | 1 | 28.49 | 28.49 | 39 | New | At Risk
7 | Canada | 1 | 1 | 179.97 | 179.97 | 36 | New | At Risk
8 | UK | 1 | 1 | 49.98 | 49.98 | 29 | New | Active
9 | USA | 1 | 1 | 31.49 | 31.49 | 25 | New | Active
10 | France | 1 | 1 | 79.96 | 79.96 | 20 | New | Active
"""


def _cells(table: str) -> list[list[str]]:
    return [line.split(" | ") for line in table.strip().splitlines()]


@pytest.fixture(scope="module")
def models(spark):
    price = {int(r[0]): D(r[2]) for r in _cells(PRODUCTS)}
    lines = []
    for order, *_, items, _units, _gross, _discount, _net, _tier in _cells(ORDERS):
        for item in items.split(", "):
            what, _, percent = item.partition("@")
            product, quantity = map(int, what.split("×"))
            lines.append((len(lines) + 1, int(order), product, quantity, price[product], D(percent or 0)))
    rows = {
        "raw_customers": [(int(r[0]), "Ann", "Lee", None, dt.date(2024, 1, 1), r[1]) for r in _cells(CUSTOMERS)],
        "raw_products": [(int(r[0]), "thing", r[1], D(r[2]), D(r[3]), 1) for r in _cells(PRODUCTS)],
        "raw_orders": [
            (int(r[0]), int(r[1]), dt.date.fromisoformat(f"2024-{r[2]}"), r[3], "standard") for r in _cells(ORDERS)
        ],
        "raw_order_items": lines,
    }
    return Models({k: spark.createDataFrame(v, RAW_SCHEMAS[k]) for k, v in rows.items()}, AS_OF)


def test_orders(models):
    got = {r.order_id: r for r in models.fct_orders.collect()}
    assert len(got) == 15
    for order, customer, _, status, items, units, gross, discount, net, tier in _cells(ORDERS):
        r = got[int(order)]
        assert (r.customer_id, r.order_status, r.total_line_items) == (int(customer), status, items.count("×"))
        assert (r.total_units, r.gross_total, r.total_discount, r.net_total) == (int(units), D(gross), D(discount), D(net))
        assert r.order_value_tier == tier
    assert sum(r.net_total for r in got.values()) == D("1280.87")


def test_products(models):
    got = {r.product_id: r for r in models.dim_products.collect()}
    for product, _, _, _, margin, percent, ordered, units, revenue, performance in _cells(PRODUCTS):
        r = got[int(product)]
        assert (r.profit_margin, r.profit_margin_percent) == (D(margin), float(percent))
        assert (r.times_ordered, r.total_units_sold, r.total_revenue) == (int(ordered), int(units), D(revenue))
        assert r.performance == performance


def test_customers_and_segments(models):
    got = {r.customer_id: r for r in models.dim_customers.collect()}
    for customer, country, orders, completed, value, average, days, segment, activity in _cells(CUSTOMERS):
        r = got[int(customer)]
        assert (r.country, r.total_orders, r.completed_orders) == (country, int(orders), int(completed))
        assert r.lifetime_value == D(value) and r.avg_order_value == pytest.approx(float(average), abs=1e-6)
        assert (r.days_since_last_order, r.customer_segment, r.activity_status) == (int(days), segment, activity)
    assert rpt_customer_segments(models.dim_customers).count() == 10


def test_calendar(spark):
    days = {r.date_day.isoformat(): r for r in dim_dates(spark, AS_OF).collect()}
    expected = {
        "2020-01-01": (20200101, 3, "Wednesday", 1, False, False),
        "2021-01-03": (20210103, 0, "Sunday", 53, True, False),
        "2024-02-29": (20240229, 4, "Thursday", 9, False, True),
    }
    for day, values in expected.items():
        r = days[day]
        assert (r.date_key, r.day_of_week, r.day_name, r.week_of_year, r.is_weekend, r.is_month_end) == values
