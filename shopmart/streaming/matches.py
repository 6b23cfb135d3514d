"""Payments matched to their orders while both arrive as streams.

One query reads both feeds.  Two tables carry what later batches need, each
written as changes keyed by batch (see :mod:`shopmart.streaming.jobs`): the
first arrival of each order, and every payment with the arrival it matches, if
any.  A batch settles its own payments against all arrivals so far, and looks
again at earlier payments whose orders have just arrived or turn out to have
arrived earlier.  So each payment's match follows from everything delivered so
far, whatever batch it came in and whichever feed was ahead, and a payment
whose order is missing stays visible with no arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopmart.sources.schemas import ORDER_FEED, ORDER_PAYMENTS
from shopmart.streaming.jobs import _file_stream, _run, apply_keyed_batch, read_keyed_latest

# An order matches a payment if it arrived from this long before it to this long after it.
LONGEST_BEFORE, LONGEST_AFTER = "interval 31 days", "interval 2 days"

PAYMENT_COLUMNS = ["payment_id", "order_id", "amount_cents", "paid_at"]


def payment_matches_stream(
    spark: SparkSession,
    payments_dir: str,
    orders_dir: str,
    target_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_every: int = 10,
) -> StreamingQuery:
    """Keep the table of payments and their orders' arrivals up to date as either feed grows."""
    payments = _file_stream(spark, ORDER_PAYMENTS, payments_dir, max_files_per_trigger).select(*PAYMENT_COLUMNS)
    orders = _file_stream(spark, ORDER_FEED, orders_dir, max_files_per_trigger).select("order_id", "loaded_at")

    def process(batch: DataFrame, batch_id: int) -> None:
        apply_match_batch(spark, batch, batch_id, target_root, compact_every)

    return _run(payments.unionByName(orders, allowMissingColumns=True), process, checkpoint_dir, available_now=available_now)


def apply_match_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target_root: str, compact_every: int = 10) -> None:
    """Settle one batch of payments and order versions (rows with a ``loaded_at``).

    Applying the same batch id again reads the tables as they stood before it
    and rewrites the same changes.
    """
    arrivals_root, matches_root = f"{target_root}/arrivals", f"{target_root}/matches"
    arrived = batch.where("loaded_at is not null").groupBy("order_id").agg(F.min("loaded_at").alias("order_arrived_at"))
    # Keyed tables keep the row with the greatest value; here that is the longest time until a far day.
    arrived = arrived.withColumn("earliness", F.expr("timestamp_ntz'9999-01-01 00:00:00' - order_arrived_at"))
    apply_keyed_batch(spark, arrived, batch_id, arrivals_root, ["order_id"], "earliness", compact_every)
    version = batch_id + 1
    arrivals = read_keyed_latest(spark, arrivals_root, ["order_id"], "earliness", upto=version).drop("earliness")

    payments = batch.where("loaded_at is null").select(*PAYMENT_COLUMNS)
    earlier = read_keyed_latest(spark, matches_root, ["payment_id"], "batch_id", upto=batch_id)
    if earlier is not None:
        payments = payments.union(earlier.select(*PAYMENT_COLUMNS).join(arrived, "order_id", "left_semi").select(*PAYMENT_COLUMNS))
    in_time = F.col("order_arrived_at").between(
        F.col("paid_at") - F.expr(LONGEST_BEFORE), F.col("paid_at") + F.expr(LONGEST_AFTER)
    )
    matched = payments.join(arrivals, "order_id", "left").select(
        *PAYMENT_COLUMNS, F.when(in_time, F.col("order_arrived_at")).alias("order_arrived_at"), F.lit(batch_id).cast("bigint").alias("batch_id")
    )
    apply_keyed_batch(spark, matched, batch_id, matches_root, ["payment_id"], "batch_id", compact_every)


def payment_matches_table(spark: SparkSession, target_root: str) -> DataFrame | None:
    """Every payment so far, with the arrival of its order; NULL while it has no match."""
    table = read_keyed_latest(spark, f"{target_root}/matches", ["payment_id"], "batch_id")
    return None if table is None else table.select(*PAYMENT_COLUMNS, "order_arrived_at")


# Reference SQL (DuckDB) for the table after both feeds have ended.
PAYMENT_MATCHES_SQL = """
with arrivals as (select order_id, min(loaded_at) as order_arrived_at from order_feed group by 1)
select p.payment_id, p.order_id, p.amount_cents, p.paid_at, a.order_arrived_at
from order_payments p left join arrivals a
  on a.order_id = p.order_id and a.order_arrived_at between p.paid_at - interval 31 days and p.paid_at + interval 2 days
"""
