"""Type-2 history of customers and point-in-time lookups against it.

A version opens when a customer first appears or when a tracked column
changes (NULL to a value and back count as changes); the open version is
closed at the same instant.  Untracked changes leave the stored version as it
is, and customers missing from an extract stay open.

Two forms compute the same history:

* :func:`scd2_apply` merges one run into an existing history.  Every join is
  on the customer key with at most one row per key on each side, so no key
  can be hot.
* :func:`scd2_backfill` replays many runs at once: one window per customer,
  ordered by run time, compares each row with the customer's previous row.
  A customer has at most one row per run, so a window holds at most as many
  rows as there are runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopmart.functions.calendar import ntz_literal
from shopmart.operators.joins import skew_split_join

def _version_id(key: str, ts: Column) -> Column:
    return F.md5(F.concat_ws("|", F.col(key).cast("string"), ts.cast("string")))


def _changed(tracked: Sequence[str], left: str, right: str) -> Column:
    """True when any tracked column differs NULL-safely between two prefixes."""
    cond = F.lit(False)
    for col in tracked:
        cond = cond | ~F.col(f"{left}{col}").eqNullSafe(F.col(f"{right}{col}"))
    return cond


def scd2_step(
    open_versions: DataFrame | None,
    current: DataFrame,
    key: str,
    check_cols: Sequence[str],
    run_ts: dt.datetime | Column,
) -> tuple[DataFrame, DataFrame | None]:
    """Apply one run to the open versions: (next open versions, versions closed now).

    Closed versions never change again, so a run only needs the open ones:
    one row per key, joined to the run's rows (one per key) on the key.
    """
    ts = ntz_literal(run_ts)
    data_cols = current.columns
    new_row = [F.col(c) for c in data_cols] + [
        _version_id(key, ts).alias("scd_id"),
        ts.alias("updated_at"),
        ts.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    ]
    if open_versions is None:
        return current.select(*new_row), None
    columns = open_versions.columns
    open_keys = open_versions.select(
        F.col(key).alias("__o_key"), *[F.col(c).alias(f"__o_{c}") for c in check_cols]
    )
    compared = current.join(open_keys, F.col(key) == F.col("__o_key"), "left")
    cur_prefixed = compared.select("*", *[F.col(c).alias(f"__c_{c}") for c in check_cols])
    is_new = F.col("__o_key").isNull() | _changed(check_cols, "__c_", "__o_")
    new_versions = cur_prefixed.where(is_new)
    closing = new_versions.where(F.col("__o_key").isNotNull()).select(
        F.col(key).alias("__close_key"), F.lit(True).alias("__close")
    )
    marked = open_versions.join(closing, F.col(key) == F.col("__close_key"), "left")
    closed_now = marked.where(F.col("__close")).select(
        *[F.col(c) for c in columns if c != "valid_to"], ts.alias("valid_to")
    ).select(*columns)
    still_open = marked.where(F.col("__close").isNull()).select(*columns)
    next_open = still_open.unionByName(new_versions.select(*new_row).select(*columns))
    return next_open, closed_now


def scd2_apply(
    history: DataFrame | None,
    current: DataFrame,
    key: str,
    check_cols: Sequence[str],
    run_ts: dt.datetime | Column,
) -> DataFrame:
    """Merge one run's rows (one per key) into ``history``; returns the next history.

    ``history`` is None on the first run.  Applying the same rows again with
    the same ``run_ts`` changes nothing.
    """
    if history is None:
        return scd2_step(None, current, key, check_cols, run_ts)[0]
    open_v = history.where(F.col("valid_to").isNull())
    closed_v = history.where(F.col("valid_to").isNotNull())
    next_open, closed_now = scd2_step(open_v, current, key, check_cols, run_ts)
    return closed_v.unionByName(closed_now).unionByName(next_open)


def scd2_runs(
    open_versions: DataFrame | None, rows: DataFrame, key: str, check_cols: Sequence[str], run_col: str
) -> DataFrame:
    """Open versions and those that the runs in ``rows`` open or close, in one pass.

    ``rows`` holds at most one row per key and run, all later than the open
    versions.  A version whose ``valid_to`` is null is open afterwards.  The
    plan is one window per key, however many runs there are.
    """
    new = scd2_backfill(rows, key, check_cols, run_col)
    if open_versions is None:
        return new
    columns = new.columns
    versions = open_versions.select(*columns).unionByName(new)
    by_key = Window.partitionBy(key).orderBy("valid_from")
    # What follows the open version is new only if it differs from it; later
    # versions were compared with each other already.
    marked = versions.select(
        "*", F.row_number().over(by_key).alias("__n"),
        *[F.lag(c).over(by_key).alias(f"__p_{c}") for c in check_cols],
    )
    starts = marked.where((F.col("__n") == 1) | _changed(check_cols, "", "__p_"))
    return starts.withColumn("valid_to", F.lead("valid_from").over(by_key)).select(*columns)


def scd2_backfill(
    rows: DataFrame, key: str, check_cols: Sequence[str], run_col: str
) -> DataFrame:
    """History after applying every run in ``rows`` in ascending ``run_col`` order.

    ``rows`` holds at most one row per key and run.  Equal to applying
    :func:`scd2_apply` run by run from an empty history.
    """
    data_cols = [c for c in rows.columns if c != run_col]
    by_key = Window.partitionBy(key).orderBy(run_col)
    prev = rows.select(
        "*", *[F.lag(c).over(by_key).alias(f"__p_{c}") for c in check_cols],
        F.row_number().over(by_key).alias("__n"),
    )
    starts = prev.where((F.col("__n") == 1) | _changed(check_cols, "", "__p_"))
    ts = F.col(run_col).cast("timestamp_ntz")
    return starts.select(
        *[F.col(c) for c in data_cols],
        _version_id(key, ts).alias("scd_id"),
        ts.alias("updated_at"),
        ts.alias("valid_from"),
        F.lead(ts).over(Window.partitionBy(key).orderBy(run_col)).alias("valid_to"),
    )


def history_as_of(history: DataFrame, at: dt.datetime | Column, key: str = "customer_id") -> DataFrame:
    """The version of each key that was valid at ``at`` (valid_from <= at < valid_to)."""
    moment = ntz_literal(at)
    return history.where(
        (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (moment < F.col("valid_to")))
    )


def attribute_at_event(
    events: DataFrame,
    history: DataFrame,
    event_key: str,
    event_time: Column,
    attribute: str,
    alias: str,
) -> DataFrame:
    """Each event with ``attribute`` of the key's version valid at ``event_time``.

    A left join on the key with the validity interval as a join condition; a
    key has only a handful of versions, and a key with very many events is
    split across tasks by :func:`~shopmart.operators.joins.skew_split_join`.
    NULL when no version covers the moment.
    """
    versions = history.select(
        F.col(event_key),
        F.col("valid_from").alias("__from"),
        F.col("valid_to").alias("__to"),
        F.col(attribute).alias(alias),
    )
    with_time = events.withColumn("__t", event_time.cast("timestamp_ntz"))
    in_interval = (F.col("__from") <= F.col("__t")) & (
        F.col("__to").isNull() | (F.col("__t") < F.col("__to"))
    )
    joined = skew_split_join(with_time, versions, event_key, "left", extra_condition=in_interval)
    return joined.drop("__from", "__to", "__t")
