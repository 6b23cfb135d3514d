"""Items left in carts, whatever order and batches the events arrive in."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopmart.sources.schemas import WEB_EVENTS
from shopmart.sources.tables import read_source
from shopmart.streaming import carts
from shopmart.streaming.jobs import run_to_completion
from tests.helpers import assert_same_rows


def _event(number, session, kind, hour, product=1):
    at = dt.datetime(2024, 3, 1) + dt.timedelta(hours=hour)
    return number, session, None, kind, product, None, at, at


# Made-up events: session a buys once at hour 30, b at the same moment as it adds, c never, d in the wrong case.
EVENTS = [
    _event(1, "a", "add_to_cart", 5), _event(2, "a", "add_to_cart", 6), _event(3, "a", "add_to_cart", 29, None),
    _event(4, "a", "purchase", 30, 9), _event(5, "a", "add_to_cart", 31), _event(6, "b", "add_to_cart", 10),
    _event(7, "b", "purchase", 10), _event(8, "c", "add_to_cart", 23, None), _event(9, "d", "add_to_cart", 1), _event(10, "d", "Purchase", 2),
]
LEFT = [1, 5, 6, 8, 9]


@pytest.mark.parametrize("order", [1, -1])
def test_result_does_not_depend_on_arrival(spark, scratch_dir, order):
    landing, target, ckpt = (f"{scratch_dir}/{name}" for name in ("in", "out", "ckpt"))
    rows = EVENTS[::order]
    for part in (rows[:4], rows[2:7], rows[7:]):  # two events are delivered twice
        spark.createDataFrame(part, WEB_EVENTS).coalesce(1).write.mode("append").parquet(landing)
        run_to_completion(carts.abandoned_carts_stream(spark, landing, target, ckpt, compact_every=2))
    assert sorted(r.event_id for r in carts.abandoned_carts_table(spark, target).collect()) == LEFT


def test_batches_and_repeats_match_reference_sql(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    events = read_source(spark, data_dir, "web_events").where("event_type in ('add_to_cart', 'purchase')")
    third = F.pmod(F.xxhash64("event_id", "ingested_at"), F.lit(3))
    for batch_id in (0, 0, 1, 2, 2):
        carts.apply_cart_batch(spark, events.where(third == batch_id), batch_id, scratch_dir, compact_every=2)
    assert assert_same_rows(carts.abandoned_carts_table(spark, scratch_dir), carts.ABANDONED_CARTS_SQL, data_dir) > 0
