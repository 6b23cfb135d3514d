"""Visits before orders and times between orders: against reference SQL and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest

from shopmart.operators import visits
from shopmart.plans import jobs
from shopmart.sources.schemas import ORDER_FEED, WEB_EVENTS
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", ["last_visit_before_order", "time_to_next_order"])
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    assert assert_same_rows(getattr(jobs, name)(spark, data_dir), getattr(jobs, f"{name.upper()}_SQL"), data_dir) > 0


def test_ties_and_sessions_shared_by_customers(spark):
    # Made-up events: a shared session, two events at one time, a visit long before.
    at = dt.datetime
    events = [
        (1, "s1", None, "browse", None, "/campaign", at(2024, 1, 1, 9), at(2024, 1, 1, 9)),
        (2, "s1", 7, "browse", None, "/p", at(2024, 1, 1, 10), at(2024, 1, 1, 10)),
        (4, "s3", 7, "browse", None, None, at(2024, 3, 1, 10), at(2024, 3, 1, 10)),
        (3, "s2", 7, "browse", None, "/q", at(2024, 3, 1, 10), at(2024, 3, 1, 10)),
    ]
    orders = [(n, who, None, None, None, when) for n, who, when in [
        (1, 7, at(2024, 2, 5)), (1, 8, at(2024, 4, 5)), (2, 7, at(2024, 3, 1, 10)), (3, 7, at(2023, 12, 31)), (4, None, at(2024, 3, 2)), (5, 7, at(2024, 3, 1, 9, 59)),
    ]]
    got = visits.last_visit_before_order(spark.createDataFrame(orders, ORDER_FEED), spark.createDataFrame(events * 2, WEB_EVENTS))
    assert {r.order_id: (r.customer_id, r.session_id, r.entry_url) for r in got.collect()} == {
        1: (7, "s1", "/campaign"), 2: (7, "s3", None), 3: (7, None, None), 4: (None, None, None), 5: (7, "s1", "/campaign"),
    }


def test_waiting_customers_count(spark):
    day = dt.date(2024, 1, 1)
    orders = [(1, 0), (1, 10), (2, 0), (2, 30), (3, 80), (4, 0), (4, 0), (9, 0)]
    table = spark.createDataFrame([(who, day + dt.timedelta(after)) for who, after in orders], "customer_id long, order_date date")
    customers = spark.createDataFrame([(n,) for n in (1, 2, 3, 4)], "customer_id long")
    got = visits.time_to_next_order(customers, table, day + dt.timedelta(100)).orderBy("days").collect()
    # Of four customers one returns after 10 days; customer 3 is seen for 20 days only, so two are left at 30.
    assert [tuple(r)[:4] for r in got] == [(1, 10, 4, 1), (1, 30, 2, 1)]
    assert [round(r.share_returned, 9) for r in got] == [0.25, 0.625]
