"""Streaming jobs: feeds arriving as files, applied batch by batch to tables.

Each job reads a landing folder of Parquet files with the table's declared
schema and processes micro-batches with ``foreachBatch``.  Everything a
batch writes is keyed by its batch id (see :mod:`shopmart.sources.versions`),
so replaying a batch after a failure rewrites the same files: the stream
checkpoint plus batch-keyed writes give exactly-once results across stops,
restarts and lost executors.

Keyed targets (latest order versions, hourly counts) are merged on read: a
batch appends only its own changes as a delta, every ``compact_every``
batches the deltas are folded into a new base, and readers take the latest
row per key over the base and the newer deltas.  A batch therefore costs
O(batch) plus an amortized share of one compaction, not a rewrite of the
table.  The customer history stream rewrites only its open versions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopmart.operators.incremental import latest_per_key
from shopmart.plans.loads import read_history, staged_extracts, write_history_run
from shopmart.sources import versions
from shopmart.sources.schemas import CUSTOMER_EXTRACTS, ORDER_FEED, WEB_EVENTS

FEED_COLUMNS = ["order_id", "customer_id", "order_date", "status", "shipping_method", "loaded_at"]


def _state_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The latest complete version written by a batch before ``batch_id``."""
    earlier = [v for v in versions.list_versions(spark, root) if v <= batch_id]
    return versions.read_version(spark, root, earlier[-1]) if earlier else None


def _keyed_roots(root: str) -> tuple[str, str]:
    root = root.rstrip("/")
    return f"{root}/base", f"{root}/deltas"


def read_keyed_latest(
    spark: SparkSession,
    root: str,
    keys: list[str],
    order_col: str,
    upto: int | None = None,
    base_below: int | None = None,
) -> DataFrame | None:
    """Latest row per key over the newest base and the deltas after it.

    ``upto`` limits the deltas (and bases) to versions at or below it;
    ``base_below`` takes only bases written before that version.
    """
    base_root, delta_root = _keyed_roots(root)
    base_limit = upto
    if base_below is not None:
        base_limit = base_below - 1 if base_limit is None else min(base_limit, base_below - 1)
    bases = [v for v in versions.list_versions(spark, base_root) if base_limit is None or v <= base_limit]
    base_v = bases[-1] if bases else None
    deltas = [
        v for v in versions.list_versions(spark, delta_root)
        if (base_v is None or v > base_v) and (upto is None or v <= upto)
    ]
    parts = []
    if base_v is not None:
        parts.append(versions.read_version(spark, base_root, base_v))
    if deltas:
        schema = parts[0].schema if parts else versions.read_version(spark, delta_root, deltas[0]).schema
        parts.append(spark.read.schema(schema).parquet(*[versions.version_path(delta_root, v) for v in deltas]))
    if not parts:
        return None
    merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return latest_per_key(merged, keys, order_col)


def apply_keyed_batch(
    spark: SparkSession,
    changes: DataFrame,
    batch_id: int,
    root: str,
    keys: list[str],
    order_col: str,
    compact_every: int,
) -> None:
    """Append one batch's changes as a delta; fold the deltas into a base every few batches."""
    base_root, delta_root = _keyed_roots(root)
    version = batch_id + 1
    versions.write_version(changes, delta_root, version)
    if version % compact_every == 0:
        merged = read_keyed_latest(spark, root, keys, order_col, upto=version, base_below=version)
        versions.write_version(merged, base_root, version)


def _file_stream(spark: SparkSession, schema, landing_dir: str, max_files: int | None) -> DataFrame:
    """Parquet files arriving in ``landing_dir``, read with the declared schema.

    ``max_files`` caps the files per micro-batch; by default a batch takes
    everything that has arrived.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def _run(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Latest version of each order ------------------------------------------------

def order_feed_latest_stream(
    spark: SparkSession,
    landing_dir: str,
    target_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_every: int = 10,
) -> StreamingQuery:
    """Keep the feed row with the greatest ``loaded_at`` per order.

    A batch first reduces itself to one row per order, then merges with the
    stored table by comparing ``loaded_at``, so a row arriving after a later
    version of its order never overwrites it, and a repeated delivery
    changes nothing.
    """
    stream = _file_stream(spark, ORDER_FEED, landing_dir, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        apply_feed_batch(spark, batch, batch_id, target_root, compact_every)

    return _run(stream, process, checkpoint_dir, available_now=available_now)


def apply_feed_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, target_root: str, compact_every: int = 10
) -> None:
    """Record one micro-batch of feed rows: each order's newest row of the batch.

    Applying the same batch id again rewrites the same delta.
    """
    changes = latest_per_key(batch.select(*FEED_COLUMNS), ["order_id"], "loaded_at")
    apply_keyed_batch(spark, changes, batch_id, target_root, ["order_id"], "loaded_at", compact_every)


def feed_latest_table(spark: SparkSession, target_root: str, upto: int | None = None) -> DataFrame | None:
    """The latest delivered version of each order (after batch ``upto - 1`` if given)."""
    table = read_keyed_latest(spark, target_root, ["order_id"], "loaded_at", upto=upto)
    return None if table is None else table.select(*FEED_COLUMNS)


# Hourly event counts ---------------------------------------------------------

def live_event_counts_stream(
    spark: SparkSession,
    landing_dir: str,
    target_root: str,
    checkpoint_dir: str,
    lateness: str = "4 days",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_every: int = 10,
) -> StreamingQuery:
    """Distinct events per event-time hour and event type, updated as events arrive.

    Repeated deliveries are dropped by event id in the stream's state, kept
    until the watermark (the latest event time seen minus ``lateness``)
    passes them; events later than that are dropped.  The
    aggregate runs in update mode, and each batch's updated counts replace
    the stored counts of their (hour, type).
    """
    stream = _file_stream(spark, WEB_EVENTS, landing_dir, max_files_per_trigger)
    # Watermarks run on zoned timestamps.  ``unix_timestamp`` reads the
    # zone-free event time as UTC whatever the session zone, so the derived
    # instant's UTC hours are the event's own hours; the reported window
    # start is taken from the zone-free time itself.
    event_time = F.timestamp_seconds(F.unix_timestamp("event_ts"))
    counts = (
        stream.select("event_id", "event_type", "event_ts", event_time.alias("event_time"))
        .withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["event_id"])
        .groupBy(F.window("event_time", "1 hour").alias("w"), "event_type")
        .agg(
            F.min(F.date_trunc("hour", "event_ts")).cast("timestamp_ntz").alias("window_start"),
            F.count(F.lit(1)).alias("events"),
        )
        .select("window_start", "event_type", "events")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        apply_count_updates(spark, batch, batch_id, target_root, compact_every)

    return _run(counts, process, checkpoint_dir, output_mode="update", available_now=available_now)


def apply_count_updates(
    spark: SparkSession, batch: DataFrame, batch_id: int, target_root: str, compact_every: int = 10
) -> None:
    """Record the counts of the (hour, type) pairs a batch updated.

    An update-mode batch carries the full current count of every pair it
    touched, so the newest batch's value wins on read; replaying a batch id
    rewrites the same delta.
    """
    changes = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    apply_keyed_batch(spark, changes, batch_id, target_root, ["window_start", "event_type"], "batch_id", compact_every)


def event_counts_table(spark: SparkSession, target_root: str) -> DataFrame | None:
    """Distinct events per event-time hour and event type, as counted so far."""
    table = read_keyed_latest(spark, target_root, ["window_start", "event_type"], "batch_id")
    if table is None:
        return None
    return table.select("window_start", "event_type", F.col("events").cast("bigint").alias("events"))


# Customer history from a stream of extracts ------------------------------------

def customer_extracts_stream(
    spark: SparkSession,
    landing_dir: str,
    target_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Apply arriving extract rows to the type-2 customer history.

    Rows of a batch are applied run by run in ascending ``extracted_at``
    with that run time.  A customer appears at most once per extract, so an
    extract split over several batches gives the same history as one run.
    """
    stream = _file_stream(spark, CUSTOMER_EXTRACTS, landing_dir, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        apply_extract_batch(spark, batch, batch_id, target_root)

    return _run(stream, process, checkpoint_dir, available_now=available_now)


def apply_extract_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target_root: str) -> None:
    """Apply one micro-batch of extract rows, from any number of extracts, to the history."""
    open_root = f"{target_root.rstrip('/')}/open"
    before = _state_before(spark, open_root, batch_id)
    write_history_run(spark, target_root, before, staged_extracts(batch), batch_id + 1)


def extract_history_table(spark: SparkSession, target_root: str) -> DataFrame | None:
    """The history the extract stream has stored so far."""
    return read_history(spark, target_root)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its source, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
