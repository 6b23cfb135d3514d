"""Erased customers lose their personal data in every table; nothing else changes."""

from __future__ import annotations

from collections import Counter

import pytest

from shopmart.plans import jobs
from shopmart.plans.erasing import PERSONAL_COLUMNS, erase_inactive_customers
from shopmart.sources.tables import read_source, table_path, write_table
from tests.helpers import assert_same_rows, duck_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counts_and_rows(spark, data_root, scratch_dir, folder):
    data_dir = f"{data_root}/{folder}"
    assert assert_same_rows(jobs.erase_inactive_customers(spark, data_dir, scratch_dir), jobs.ERASE_INACTIVE_CUSTOMERS_SQL, data_dir) == 4
    _, rows = duck_rows(
        """
        select customer_id from (
          select customer_id, created_at::timestamp as seen from raw_customers
          union all select customer_id, order_date::timestamp from raw_orders union all select customer_id, event_ts from web_events
        ) where customer_id in (select customer_id from raw_customers) group by 1 having max(seen) < timestamp '2023-01-01'
        """,
        data_dir,
    )
    erased = {r[0] for r in rows}
    assert erased
    history = jobs.customers_snapshot(spark, data_dir)
    for name, personal in PERSONAL_COLUMNS.items():
        before = history if name == "customers_snapshot" else read_source(spark, data_dir, name)
        columns = before.columns
        after = spark.read.parquet(table_path(scratch_dir, name)).select(*columns)
        expected = Counter(
            tuple(None if r.customer_id in erased and c in personal else r[c] for c in columns) for r in before.collect()
        )
        assert Counter(map(tuple, after.collect())) == expected, name


def test_sources_are_never_overwritten(spark, data_root, scratch_dir):
    for name in ("raw_customers", "raw_orders", "customer_extracts", "web_events"):
        write_table(read_source(spark, f"{data_root}/odd", name).limit(5), table_path(scratch_dir, name))
    raw = {name: read_source(spark, scratch_dir, name) for name in ("raw_customers", "raw_orders", "customer_extracts", "web_events")}
    with pytest.raises(ValueError, match="elsewhere"):
        erase_inactive_customers(raw, jobs.ERASED_BEFORE, scratch_dir)
