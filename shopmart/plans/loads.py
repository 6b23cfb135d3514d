"""Stateful batch loads: the customer history and the incremental order target.

Both keep their table as numbered versions (see :mod:`shopmart.sources.versions`)
so each run reads the stored state and writes the next one; a stopped job
resumes from the last complete version, and runs it already applied are
skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmart.functions.calendar import ntz_literal
from shopmart.operators import history, incremental
from shopmart.operators.staging import stg_customers
from shopmart.session import reliable_checkpoint
from shopmart.sources import versions

# The customer history tracks these columns, keyed by customer.
SNAPSHOT_KEY = "customer_id"
SNAPSHOT_CHECK_COLS = ("email", "country")


def staged_extracts(customer_extracts: DataFrame) -> DataFrame:
    """Extract rows staged as customers are, keeping the extract time."""
    return stg_customers(customer_extracts, keep=("extracted_at",))


def _history_roots(root: str) -> tuple[str, str, str]:
    root = root.rstrip("/")
    return f"{root}/open", f"{root}/closed", f"{root}/runs"


def read_history(spark: SparkSession, root: str, version: int | None = None) -> DataFrame | None:
    """The stored history: the open versions of ``version`` (the latest by default)
    and every closed part written up to it."""
    open_root, closed_root, _ = _history_roots(root)
    if version is None:
        version = versions.latest_version(spark, open_root)
        if version is None:
            return None
    open_df = versions.read_version(spark, open_root, version)
    parts = [versions.version_path(closed_root, k) for k in versions.list_versions(spark, closed_root) if k <= version]
    if not parts:
        return open_df
    closed = spark.read.schema(open_df.schema).parquet(*parts)
    return closed.unionByName(open_df)


def write_history_run(
    spark: SparkSession,
    root: str,
    open_before: DataFrame | None,
    rows: DataFrame,
    version: int,
) -> None:
    """Apply the staged rows of one or more extracts in time order and store them as ``version``.

    Only the open versions are read and rewritten; the versions the runs
    close are written once, as their own part, before the new open set
    (the commit point), so rewriting a version after a failure is safe.
    """
    open_root, closed_root, _ = _history_roots(root)
    after = reliable_checkpoint(
        history.scd2_runs(open_before, rows, SNAPSHOT_KEY, SNAPSHOT_CHECK_COLS, "extracted_at")
    )
    versions.write_version(after.where("valid_to is not null"), closed_root, version)
    versions.write_version(after.where("valid_to is null"), open_root, version)


def snapshot_extract_runs(spark: SparkSession, customer_extracts: DataFrame, history_root: str) -> DataFrame:
    """Apply each extract newer than the stored history, oldest first; return the history.

    Each distinct ``extracted_at`` is one run with that run time.  The run
    times are few (one per extract), so the driver walks them in order; the
    rows of each run stay on the executors.  Each run reads only the open
    versions and writes the next open set plus the versions it closed, so a
    run's cost follows the number of customers, not the length of the
    history, and lineage never grows across runs.
    """
    open_root, _, runs_root = _history_roots(history_root)
    runs = [
        row[0]
        for row in customer_extracts.select("extracted_at").distinct().orderBy("extracted_at").collect()
    ]
    # A version counts once its run time is stored, so a run that stopped
    # before that is done again.
    version = versions.latest_version(spark, runs_root)
    applied_until = None
    if version is not None:
        applied_until = versions.read_version(spark, runs_root, version).collect()[0].run_ts
    staged = staged_extracts(customer_extracts)
    for run_ts in runs:
        if applied_until is not None and run_ts <= applied_until:
            continue
        rows = staged.where(F.col("extracted_at") == ntz_literal(run_ts))
        before = versions.read_version(spark, open_root, version) if version is not None else None
        nxt = 1 if version is None else version + 1
        write_history_run(spark, history_root, before, rows, nxt)
        marker = spark.createDataFrame([(run_ts,)], "run_ts timestamp_ntz")
        versions.write_version(marker.coalesce(1), runs_root, nxt)
        version, applied_until = nxt, run_ts
    current = None if version is None else read_history(spark, history_root, version)
    if current is None:
        return history.scd2_step(None, staged.drop("extracted_at"), SNAPSHOT_KEY, SNAPSHOT_CHECK_COLS, F.lit(None))[0].limit(0)
    return current


def history_from_extracts(customer_extracts: DataFrame) -> DataFrame:
    """The history all extracts produce, computed in one pass (same rows as the run loop)."""
    return history.scd2_backfill(
        staged_extracts(customer_extracts), SNAPSHOT_KEY, SNAPSHOT_CHECK_COLS, "extracted_at"
    )


# Incremental orders ----------------------------------------------------------

# Rows per file written for the runs of one incremental commit.
ROWS_PER_RUN_FILE = 1_000_000

_STATE_SCHEMA = T.StructType(
    [
        T.StructField("last_run_day", T.DateType()),
        T.StructField("target_max_date", T.DateType()),
        T.StructField("has_rows", T.BooleanType()),
        T.StructField("base_version", T.IntegerType()),
        T.StructField("base_last_day", T.DateType()),
    ]
)


def _incremental_roots(target_root: str) -> tuple[str, str, str]:
    root = target_root.rstrip("/")
    return f"{root}/data", f"{root}/_state", f"{root}/runs"


def _latest_state(spark: SparkSession, state_root: str):
    version = versions.latest_version(spark, state_root)
    if version is None:
        return None, None
    return version, versions.read_version(spark, state_root, version).collect()[0]


def read_incremental_target(spark: SparkSession, target_root: str) -> DataFrame | None:
    """The incremental target: the last compacted base merged with the runs after it.

    Run folders of a commit whose state was never written (an interrupted
    call) are ignored.
    """
    data_root, state_root, runs_root = _incremental_roots(target_root)
    state_version, state = _latest_state(spark, state_root)
    if state is None:
        return None
    parts = []
    if state.base_version is not None:
        parts.append(versions.read_version(spark, data_root, state.base_version).select(*incremental.TARGET_COLUMNS))
    committed = [
        v for v in versions.list_versions(spark, runs_root)
        if v <= state_version and (state.base_version is None or v > state.base_version)
    ]
    if committed:
        runs = spark.read.parquet(*[versions.version_path(runs_root, v) for v in committed])
        parts.append(runs.select(*incremental.TARGET_COLUMNS))
    if not parts:
        return None
    merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return incremental.latest_per_key(merged, ["order_id"], "loaded_at")


def load_orders_incrementally(
    spark: SparkSession,
    order_feed: DataFrame,
    target_root: str,
    days_per_commit: int | None = None,
    compact_every: int = 10,
) -> DataFrame:
    """Apply every feed day not yet loaded into the target at ``target_root``.

    Pending days are planned together (see :mod:`shopmart.operators.incremental`)
    and committed ``days_per_commit`` days at a time (all at once by default).
    A commit writes the applied rows of its runs, with their ``run_day``, as
    one folder under ``runs/`` (so the target after any run can be rebuilt,
    :func:`target_after_run`) and a state row with the last loaded day and
    the target's largest order date, worked out from the planned rows
    without reading the target.  Every ``compact_every`` commits the runs
    are folded into a new base under ``data/``; readers merge the base with
    the later runs (:func:`read_incremental_target`).  A later call resumes
    after the last committed day without reapplying it.
    """
    data_root, state_root, runs_root = _incremental_roots(target_root)
    version, state = _latest_state(spark, state_root)
    last_day = prior_max = base_version = base_last_day = None
    has_rows = False
    if state is not None:
        last_day, prior_max, has_rows = state.last_run_day, state.target_max_date, state.has_rows
        base_version, base_last_day = state.base_version, state.base_last_day

    offered = incremental.offered_rows(incremental.stage_feed(order_feed))
    if last_day is not None:
        offered = offered.where(F.col("run_day") > F.lit(last_day))
    # Stored once: listing the pending days and planning each chunk both read it.
    offered = reliable_checkpoint(offered)
    pending_days = [r[0] for r in offered.select("run_day").distinct().orderBy("run_day").collect()]
    step = days_per_commit or max(len(pending_days), 1)
    for start in range(0, len(pending_days), step):
        chunk = pending_days[start : start + step]
        rows = offered.where(F.col("run_day").between(F.lit(chunk[0]), F.lit(chunk[-1])))
        planned = reliable_checkpoint(incremental.plan_runs(rows, prior_max, has_rows))
        applied = planned.where(F.col("applied"))
        summary = applied.agg(F.max("order_date").alias("m"), F.count(F.lit(1)).alias("n")).collect()[0]
        version = 1 if version is None else version + 1
        # One folder per commit, rewritten whole if the commit is replayed;
        # sorted by day so each file holds a few consecutive runs.
        files = max(1, -(-summary.n // ROWS_PER_RUN_FILE))
        versions.write_version(
            applied.select(*incremental.TARGET_COLUMNS, "run_day").repartitionByRange(files, "run_day", "order_id"),
            runs_root,
            version,
        )
        dates = [d for d in (prior_max, summary.m) if d is not None]
        prior_max = max(dates) if dates else None
        has_rows = has_rows or summary.n > 0
        if version % compact_every == 0:
            pending_state = spark.createDataFrame(
                [(chunk[-1], prior_max, has_rows, base_version, base_last_day)], _STATE_SCHEMA
            )
            versions.write_version(pending_state.coalesce(1), state_root, version)
            base = read_incremental_target(spark, target_root)
            if base is not None:
                versions.write_version(base, data_root, version)
                base_version, base_last_day = version, chunk[-1]
        new_state = spark.createDataFrame(
            [(chunk[-1], prior_max, has_rows, base_version, base_last_day)], _STATE_SCHEMA
        )
        versions.write_version(new_state.coalesce(1), state_root, version)
    target = read_incremental_target(spark, target_root)
    if target is None:
        return incremental.stage_feed(order_feed).select(*incremental.TARGET_COLUMNS).limit(0)
    return target.select(*incremental.TARGET_COLUMNS)


def target_after_run(spark: SparkSession, target_root: str, run_day) -> DataFrame:
    """The incremental target as it stood after the run of ``run_day``.

    Rebuilt from the committed run folders: the latest applied row per order
    among runs up to that day.
    """
    _, state_root, runs_root = _incremental_roots(target_root)
    state_version, _ = _latest_state(spark, state_root)
    committed = [v for v in versions.list_versions(spark, runs_root) if state_version is not None and v <= state_version]
    runs = spark.read.parquet(*[versions.version_path(runs_root, v) for v in committed])
    runs = runs.where(F.col("run_day") <= F.lit(run_day))
    return incremental.latest_per_key(
        runs.select(*incremental.TARGET_COLUMNS), ["order_id"], "loaded_at"
    )


def skipped_feed_rows(order_feed: DataFrame) -> DataFrame:
    """Offered rows that a load of the whole feed from an empty target skips."""
    planned = incremental.plan_runs(incremental.offered_rows(incremental.stage_feed(order_feed)))
    return incremental.skipped_rows(planned)
