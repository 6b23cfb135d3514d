"""Incremental loading of order headers from the change feed.

A run is one calendar day of arrivals.  It offers each order's latest row of
that day; the first run inserts everything offered, and every later run
keeps only rows dated strictly after the largest order date already in the
target and upserts them by order id.  Late rows, rows on the current maximum
date and later status changes of loaded orders are therefore skipped.

Because the target's largest date after a run is the running maximum of every
date offered so far (a skipped row is never above it), all runs can be
planned at once: a per-day maximum, a running maximum over the days and one
filter.  The day table has one row per arrival day, a size set by the
calendar rather than by the data, which is what lets it be broadcast and
scanned by one ordered window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopmart.operators.staging import stg_orders

TARGET_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "order_status",
    "shipping_method",
    "is_completed",
    "loaded_at",
]


def stage_feed(order_feed: DataFrame) -> DataFrame:
    """Feed rows staged like order headers, with arrival time and arrival day."""
    return stg_orders(order_feed, keep=("loaded_at",)).withColumn("run_day", F.to_date("loaded_at"))


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """The row with the greatest ``order_col`` for each key.

    One aggregate keeps the maximum (order, row) pair per key, so a key's rows
    are combined before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(F.col(order_col).alias("__order"), *[F.col(c) for c in others])
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("__latest"))
        .select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in others])
        .select(*df.columns)
    )


def offered_rows(staged_feed: DataFrame) -> DataFrame:
    """Per run day, each order's latest row of that day."""
    return latest_per_key(staged_feed, ["run_day", "order_id"], "loaded_at")


def plan_runs(
    offered: DataFrame,
    prior_max: dt.date | None = None,
    has_target: bool = False,
) -> DataFrame:
    """Offered rows with ``target_max_date`` (before their run) and ``applied``.

    ``prior_max`` and ``has_target`` describe a stored target when resuming;
    without one the earliest day is the first run and applies everything.
    """
    days = offered.groupBy("run_day").agg(F.max("order_date").alias("__day_max"))
    ordered = Window.orderBy("run_day")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    running = F.max("__day_max").over(earlier)
    if prior_max is not None:
        running = F.greatest(running, F.lit(prior_max))
    first = F.lit(False) if has_target else (F.row_number().over(ordered) == 1)
    days = days.select(
        "run_day",
        running.alias("target_max_date"),
        first.alias("is_first_run"),
    )
    planned = offered.join(F.broadcast(days), "run_day")
    applied = F.col("is_first_run") | (
        F.col("order_date").isNotNull() & (F.col("order_date") > F.col("target_max_date"))
    )
    return planned.withColumn("applied", F.coalesce(applied, F.lit(False)))


def skipped_rows(planned: DataFrame) -> DataFrame:
    """Offered rows of later runs that were not applied, with the reason."""
    return planned.where(~F.col("applied") & ~F.col("is_first_run")).select(
        "order_id",
        "order_date",
        F.col("order_status").alias("status"),
        "loaded_at",
        "target_max_date",
        F.when(F.col("order_date").isNull(), "null_date").otherwise("not_after_max").alias("reason"),
    )


def incremental_merge(target: DataFrame | None, source: DataFrame, key: str, cursor: str) -> DataFrame:
    """One incremental run: the next target after merging ``source`` into ``target``.

    Without a target (or with an empty one) every source row is loaded.
    Otherwise only source rows whose ``cursor`` is strictly after the
    target's largest cursor are taken (a NULL cursor never is), and they
    replace target rows with the same ``key``.  The largest cursor is one
    value, read once.
    """
    if target is None:
        return source
    largest = target.agg(F.max(cursor).alias("m")).collect()[0].m
    if largest is None:
        if target.limit(1).count() == 0:
            return source
        return target
    new = source.where(F.col(cursor) > F.lit(largest))
    kept = target.join(new.select(key).distinct(), key, "left_anti")
    return kept.unionByName(new)
