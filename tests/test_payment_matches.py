"""Payments and orders streamed in different orders, batch sizes and runs give one result."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopmart.sources.schemas import ORDER_FEED, ORDER_PAYMENTS
from shopmart.sources.tables import read_source
from shopmart.streaming import matches
from shopmart.streaming.jobs import run_to_completion
from tests.helpers import assert_same_rows


def _t(day, hour=0):
    return dt.datetime(2024, 3, 1) + dt.timedelta(days=day, hours=hour)


# Made-up feeds: order 1 arrives in time, 2 too late, 3 long before, 4 never, 5 exactly at both bounds.
ORDERS = [(n, 7, None, None, None, when) for n, when in [(1, _t(0)), (1, _t(9)), (2, _t(5)), (3, _t(-40)), (3, _t(1)), (5, _t(0)), (1, _t(0))]]
PAYMENTS = [(n, order, cents, "card", when) for n, order, cents, when in [
    (10, 1, 500, _t(1)), (11, 1, -500, _t(20)), (20, 2, None, _t(2, 23)), (30, 3, 100, _t(2)), (40, 4, 100, _t(2)), (50, 5, 1, _t(31)), (51, 5, 1, _t(-2)), (52, 5, 1, _t(31, 1)), (60, None, 1, _t(0)),
]]
EXPECTED = {10: _t(0), 11: _t(0), 20: None, 30: None, 40: None, 50: _t(0), 51: _t(0), 52: None, 60: None}


@pytest.mark.parametrize("ahead", ["payments", "orders", "both"])
def test_result_does_not_depend_on_arrival(spark, scratch_dir, ahead):
    target, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    folders = {"payments": (f"{scratch_dir}/payments", PAYMENTS, ORDER_PAYMENTS), "orders": (f"{scratch_dir}/orders", ORDERS, ORDER_FEED)}

    def land(name, rows):
        folder, _, schema = folders[name]
        for row in [rows] if ahead == "both" else [rows[:3], rows[3:]]:
            spark.createDataFrame(row, schema).coalesce(1).write.mode("append").parquet(folder)

    def run():
        run_to_completion(matches.payment_matches_stream(
            spark, folders["payments"][0], folders["orders"][0], target, ckpt, max_files_per_trigger=1, compact_every=2
        ))
        return {r.payment_id: r.order_arrived_at for r in matches.payment_matches_table(spark, target).collect()}

    if ahead != "both":
        other = "orders" if ahead == "payments" else "payments"
        spark.createDataFrame([], folders[other][2]).write.parquet(folders[other][0])
        land(ahead, folders[ahead][1])
        first = run()  # stopped here; what waits is visible
        assert first == (dict.fromkeys(EXPECTED) if ahead == "payments" else {})
        land(other, list(reversed(folders[other][1])))
    else:
        land("payments", PAYMENTS)
        land("orders", ORDERS)
    assert run() == EXPECTED
    assert run() == EXPECTED
    assert matches.payment_matches_table(spark, target).count() == len(PAYMENTS)


def test_a_repeated_batch_changes_nothing(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    payments = read_source(spark, data_dir, "order_payments").select(*matches.PAYMENT_COLUMNS)
    orders = read_source(spark, data_dir, "order_feed").select("order_id", "loaded_at")
    both = payments.unionByName(orders, allowMissingColumns=True)
    half = F.pmod(F.xxhash64("order_id", "paid_at", "loaded_at"), F.lit(2))
    for batch_id, part in [(0, 0), (0, 0), (1, 1), (1, 1)]:
        matches.apply_match_batch(spark, both.where(half == part), batch_id, scratch_dir, compact_every=2)
    assert_same_rows(matches.payment_matches_table(spark, scratch_dir), matches.PAYMENT_MATCHES_SQL, data_dir)
