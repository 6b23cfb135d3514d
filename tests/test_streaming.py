"""Stream jobs on small hand-built landing folders, stopped and restarted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopmart.plans import loads
from shopmart.sources import versions
from shopmart.sources.schemas import CUSTOMER_EXTRACTS, ORDER_FEED, WEB_EVENTS
from shopmart.streaming import jobs


def _land(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def _t(day, hour=0, minute=0):
    return dt.datetime(2024, 3, day, hour, minute)


def test_order_feed_keeps_latest_version_across_restarts(spark, scratch_dir):
    landing, target, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    d = dt.date(2024, 3, 1)
    # Made-up feed rows.
    _land(spark, [(1, 7, d, "pending", "standard", _t(1)), (2, 8, d, None, None, _t(1))], ORDER_FEED, landing)
    _land(spark, [(1, 7, d, "completed", "standard", _t(3)), (1, 7, d, "completed", "standard", _t(3))],
          ORDER_FEED, landing)
    jobs.run_to_completion(jobs.order_feed_latest_stream(spark, landing, target, ckpt, max_files_per_trigger=1))
    # A stale version of order 1 arrives after its later version, and a new order.
    _land(spark, [(1, 7, d, "Completed", "express", _t(2)), (3, None, None, "pending", None, _t(4))],
          ORDER_FEED, landing)
    jobs.run_to_completion(jobs.order_feed_latest_stream(spark, landing, target, ckpt, max_files_per_trigger=1))
    rows = sorted(tuple(r) for r in jobs.feed_latest_table(spark, target).collect())
    assert rows == [
        (1, 7, d, "completed", "standard", _t(3)),
        (2, 8, d, None, None, _t(1)),
        (3, None, None, "pending", None, _t(4)),
    ]
    # A restart with no new files changes nothing.
    jobs.run_to_completion(jobs.order_feed_latest_stream(spark, landing, target, ckpt, max_files_per_trigger=1))
    again = sorted(tuple(r) for r in jobs.feed_latest_table(spark, target).collect())
    assert again == rows


def _event(event_id, event_type, ts, ingested):
    return (event_id, "s-1", None, event_type, None, "/p", ts, ingested)


def test_event_counts_drop_repeats_and_admit_late_events(spark, scratch_dir):
    landing, target, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    # Made-up clickstream.
    _land(spark, [
        _event(1, "browse", _t(1, 10, 5), _t(1, 10, 6)),
        _event(2, "browse", _t(1, 10, 50), _t(1, 10, 51)),
        _event(3, "Browse", _t(1, 10, 55), _t(1, 10, 56)),
    ], WEB_EVENTS, landing)
    _land(spark, [
        _event(4, "purchase", _t(3, 9, 0), _t(3, 9, 1)),
        _event(1, "browse", _t(1, 10, 5), _t(3, 9, 2)),     # repeated delivery, a later batch
        _event(5, "browse", _t(1, 10, 20), _t(3, 20, 0)),   # late by more than two days
    ], WEB_EVENTS, landing)
    jobs.run_to_completion(jobs.live_event_counts_stream(spark, landing, target, ckpt, max_files_per_trigger=1))
    _land(spark, [_event(6, "browse", _t(1, 11, 0), _t(4, 9, 0))], WEB_EVENTS, landing)
    jobs.run_to_completion(jobs.live_event_counts_stream(spark, landing, target, ckpt, max_files_per_trigger=1))
    rows = sorted(tuple(r) for r in jobs.event_counts_table(spark, target).collect())
    assert rows == [
        (dt.datetime(2024, 3, 1, 10), "Browse", 1),
        (dt.datetime(2024, 3, 1, 10), "browse", 3),
        (dt.datetime(2024, 3, 1, 11), "browse", 1),
        (dt.datetime(2024, 3, 3, 9), "purchase", 1),
    ]


def test_extract_stream_equals_batch_history(spark, scratch_dir, data_root):
    from shopmart.sources.tables import read_source

    landing, target, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    extracts = read_source(spark, f"{data_root}/sf0.001", "customer_extracts")
    runs = [r[0] for r in extracts.select("extracted_at").distinct().orderBy("extracted_at").collect()]
    for i, run in enumerate(runs):
        part = extracts.where(F.col("extracted_at") == F.lit(run).cast("timestamp_ntz"))
        # Split each extract over two files, so over two micro-batches.
        part.where(F.col("customer_id") < 60).coalesce(1).write.mode("append").parquet(landing)
        part.where(F.col("customer_id") >= 60).coalesce(1).write.mode("append").parquet(landing)
        if i == 1:
            jobs.run_to_completion(jobs.customer_extracts_stream(spark, landing, target, ckpt, max_files_per_trigger=1))
    jobs.run_to_completion(jobs.customer_extracts_stream(spark, landing, target, ckpt, max_files_per_trigger=1))
    streamed = jobs.extract_history_table(spark, target)
    batch = loads.snapshot_extract_runs(spark, extracts, f"{scratch_dir}/batch")
    cols = [c for c in batch.columns]
    assert sorted(map(tuple, streamed.select(cols).collect()), key=str) == sorted(
        map(tuple, batch.select(cols).collect()), key=str
    )
    assert streamed.where(F.col("valid_to").isNull()).groupBy("customer_id").count().where("count > 1").count() == 0



def test_replayed_batches_change_nothing(spark, scratch_dir):
    d = dt.date(2024, 3, 1)
    root = f"{scratch_dir}/feed"
    # Made-up feed rows in two micro-batches.
    b0 = spark.createDataFrame([(1, 7, d, "pending", "standard", _t(1))], ORDER_FEED)
    b1 = spark.createDataFrame([(1, 7, d, "completed", "standard", _t(2)), (2, 8, d, None, None, _t(2))], ORDER_FEED)
    jobs.apply_feed_batch(spark, b0, 0, root)
    jobs.apply_feed_batch(spark, b1, 1, root)
    once = sorted(tuple(r) for r in jobs.feed_latest_table(spark, root).collect())
    # A restart replays the last batch, then the first one again.
    jobs.apply_feed_batch(spark, b1, 1, root)
    assert sorted(tuple(r) for r in jobs.feed_latest_table(spark, root).collect()) == once
    jobs.apply_feed_batch(spark, b0, 0, root)
    assert sorted(tuple(r) for r in jobs.feed_latest_table(spark, root, upto=1).collect()) == [
        (1, 7, d, "pending", "standard", _t(1))
    ]
    assert sorted(tuple(r) for r in jobs.feed_latest_table(spark, root).collect()) == once

    hist = f"{scratch_dir}/hist"
    # Made-up extract rows.
    e0 = spark.createDataFrame([(1, "A", "B", "a@x", d, "UK", _t(1)), (2, "C", "D", None, d, "US", _t(1))], CUSTOMER_EXTRACTS)
    e1 = spark.createDataFrame([(1, "A", "B", "new@x", d, "UK", _t(2))], CUSTOMER_EXTRACTS)
    jobs.apply_extract_batch(spark, e0, 0, hist)
    jobs.apply_extract_batch(spark, e1, 1, hist)
    first = sorted(map(str, jobs.extract_history_table(spark, hist).collect()))
    jobs.apply_extract_batch(spark, e1, 1, hist)
    assert sorted(map(str, jobs.extract_history_table(spark, hist).collect())) == first
    assert len(first) == 3


def test_event_hours_do_not_depend_on_the_session_zone(spark, scratch_dir):
    zone = spark.conf.get("spark.sql.session.timeZone")
    # Made-up clickstream.
    rows = [_event(1, "browse", _t(1, 10, 15), _t(1, 10, 16)), _event(2, "browse", _t(1, 10, 59), _t(1, 11, 0))]
    results = []
    for i, tz in enumerate(["UTC", "Asia/Kolkata"]):
        spark.conf.set("spark.sql.session.timeZone", tz)
        try:
            landing, target, ckpt = (f"{scratch_dir}/{i}/{p}" for p in ("in", "out", "ckpt"))
            _land(spark, rows, WEB_EVENTS, landing)
            jobs.run_to_completion(jobs.live_event_counts_stream(spark, landing, target, ckpt, max_files_per_trigger=1))
            results.append(sorted(tuple(r) for r in jobs.event_counts_table(spark, target).collect()))
        finally:
            spark.conf.set("spark.sql.session.timeZone", zone)
    assert results[0] == results[1] == [(dt.datetime(2024, 3, 1, 10), "browse", 2)]


def test_compaction_keeps_the_latest_versions(spark, scratch_dir):
    d = dt.date(2024, 3, 1)
    root = f"{scratch_dir}/feed"
    # Made-up feed rows over five micro-batches; a stale version of order 1
    # arrives after a compaction.
    batches = [
        [(1, 7, d, "pending", "standard", _t(1))],
        [(2, 8, d, "pending", "express", _t(2))],
        [(1, 7, d, "completed", "standard", _t(3))],
        [(1, 7, d, "shipped", "standard", _t(2)), (3, 9, None, None, None, _t(4))],
        [(2, 8, d, "cancelled", "express", _t(5))],
    ]
    for i, rows in enumerate(batches):
        jobs.apply_feed_batch(spark, spark.createDataFrame(rows, ORDER_FEED), i, root, compact_every=2)
    expected = [
        (1, 7, d, "completed", "standard", _t(3)),
        (2, 8, d, "cancelled", "express", _t(5)),
        (3, 9, None, None, None, _t(4)),
    ]
    assert sorted(tuple(r) for r in jobs.feed_latest_table(spark, root).collect()) == expected
    # Replaying a batch that compacted rewrites the same base.
    jobs.apply_feed_batch(spark, spark.createDataFrame(batches[3], ORDER_FEED), 3, root, compact_every=2)
    assert sorted(tuple(r) for r in jobs.feed_latest_table(spark, root).collect()) == expected
    assert versions.list_versions(spark, f"{root}/base") == [2, 4]
