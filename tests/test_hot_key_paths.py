"""Jobs whose joins split hot keys give the reference rows when every big key is split."""

from __future__ import annotations

import pytest

from shopmart.operators.joins import HOT_KEY_ROWS_CONF
from shopmart.plans import jobs
from tests.helpers import assert_same_rows

CASES = {
    "fct_orders": (jobs.fct_orders, jobs.FCT_ORDERS_SQL),
    "check_relationships": (jobs.check_relationships, jobs.CHECK_RELATIONSHIPS_SQL),
    "orders_country_at_order_time": (jobs.orders_country_at_order_time, jobs.ORDERS_COUNTRY_AT_ORDER_TIME_SQL),
    "order_lines_validate": (jobs.order_lines_validate, jobs.ORDER_LINES_VALIDATE_SQL),
    "conversion_funnel": (jobs.conversion_funnel, jobs.CONVERSION_FUNNEL_SQL),
    "event_sessions": (jobs.event_sessions, jobs.EVENT_SESSIONS_SQL),
}


@pytest.fixture()
def low_threshold(spark):
    spark.conf.set(HOT_KEY_ROWS_CONF, "20")
    yield
    spark.conf.unset(HOT_KEY_ROWS_CONF)


@pytest.mark.parametrize("name", sorted(CASES))
def test_split_paths_match_reference_sql(spark, data_root, low_threshold, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/odd"
    assert_same_rows(job(spark, data_dir), sql, data_dir)
