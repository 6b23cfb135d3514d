"""The refreshed order fact against every month's fact worked out from scratch."""

from __future__ import annotations

import datetime as dt

import pytest

from shopmart.plans import jobs
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_call_matches_reference_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert assert_same_rows(jobs.order_fact_refresh(spark, data_dir), jobs.ORDER_FACT_REFRESH_SQL, data_dir) > 0
