"""Type-2 history, point-in-time lookups and incremental loads against reference SQL."""

from __future__ import annotations

import pytest

from shopmart.plans import jobs
from tests.helpers import assert_same_rows, schema_of

NTZ = "timestamp_ntz"
HISTORY_SCHEMA = [
    ("customer_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
    ("country", "string"), ("customer_created_at", "date"), ("full_name", "string"),
    ("email", "string"), ("scd_id", "string"), ("updated_at", NTZ), ("valid_from", NTZ),
    ("valid_to", NTZ),
]

CASES = {
    "customers_snapshot": (jobs.customers_snapshot, jobs.CUSTOMERS_SNAPSHOT_SQL, HISTORY_SCHEMA),
    "customer_history_as_of": (
        jobs.customer_history_as_of, jobs.CUSTOMER_HISTORY_AS_OF_SQL,
        [("customer_id", "bigint"), ("full_name", "string"), ("email", "string"),
         ("country", "string"), ("valid_from", NTZ), ("valid_to", NTZ)],
    ),
    "orders_country_at_order_time": (
        jobs.orders_country_at_order_time, jobs.ORDERS_COUNTRY_AT_ORDER_TIME_SQL,
        [("order_id", "bigint"), ("customer_id", "bigint"), ("order_date", "date"),
         ("country_at_order", "string")],
    ),
    "incremental_orders": (
        jobs.incremental_orders, jobs.INCREMENTAL_ORDERS_SQL,
        [("order_id", "bigint"), ("customer_id", "bigint"), ("order_date", "date"),
         ("order_status", "string"), ("shipping_method", "string"), ("is_completed", "boolean"),
         ("loaded_at", NTZ)],
    ),
    "incremental_skipped_rows": (
        jobs.incremental_skipped_rows, jobs.INCREMENTAL_SKIPPED_ROWS_SQL,
        [("order_id", "bigint"), ("order_date", "date"), ("status", "string"),
         ("loaded_at", NTZ), ("target_max_date", "date"), ("reason", "string")],
    ),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_history_job_matches_reference_sql(spark, data_root, folder, name):
    job, sql, schema = CASES[name]
    data_dir = f"{data_root}/{folder}"
    df = job(spark, data_dir)
    assert schema_of(df) == schema
    assert assert_same_rows(df, sql, data_dir) > 0
