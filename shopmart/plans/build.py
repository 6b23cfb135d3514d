"""Seed loading and the one-command build.

The build runs the project's steps in dependency order: load the seed CSV
files into raw tables, build and store the marts from those tables, bring the
customer history up to date from the extracts and run the declared data
tests.  It reports one row per step and object.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.plans import loads, marts
from shopmart.plans.models import DEFAULT_AS_OF, DEFAULT_RUN_TS, Models, read_raw
from shopmart.sources.schemas import RAW_SCHEMAS
from shopmart.sources.tables import load_csv, write_table


def load_seeds(spark: SparkSession, csv_paths: dict[str, str], out_dir: str) -> DataFrame:
    """Read each seed CSV with its table's declared schema and write it as a raw table.

    A field that does not parse fails the whole job.  Returns (table_name,
    row_count) counted from the written tables.
    """
    out_dir = out_dir.rstrip("/")
    for name, path in csv_paths.items():
        write_table(load_csv(spark, path, RAW_SCHEMAS[name]), f"{out_dir}/{name}.parquet")
    parts = [
        spark.read.parquet(f"{out_dir}/{name}.parquet")
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in csv_paths
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def full_build(
    spark: SparkSession,
    csv_paths: dict[str, str],
    customer_extracts: DataFrame,
    out_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Seeds, models, snapshot and tests in order; one row per step and object.

    Columns: step, object_name, row_count (rows written, or failures for a
    test) and status ('ok', or a test's 'pass' / 'fail').
    """
    out_dir = out_dir.rstrip("/")
    raw_dir = f"{out_dir}/raw"
    seeded = load_seeds(spark, csv_paths, raw_dir).select(
        F.lit("seed").alias("step"),
        F.col("table_name").alias("object_name"),
        "row_count",
        F.lit("ok").alias("status"),
    )
    models = Models(read_raw(spark, raw_dir), as_of, run_ts)
    built = marts.build_marts(models, f"{out_dir}/marts").select(
        F.lit("model").alias("step"),
        F.col("table_name").alias("object_name"),
        "row_count",
        F.lit("ok").alias("status"),
    )
    history_root = f"{out_dir}/snapshots/customers_snapshot"
    loads.snapshot_extract_runs(spark, customer_extracts, history_root)
    snap = loads.read_history(spark, history_root)
    snapped = snap.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit("snapshot").alias("step"),
        F.lit("customers_snapshot").alias("object_name"),
        "row_count",
        F.lit("ok").alias("status"),
    )
    tested = marts.run_data_tests(models).select(
        F.lit("test").alias("step"),
        F.concat_ws(".", "relation", "test_name", F.coalesce("column_name", F.lit(""))).alias("object_name"),
        F.col("failures").alias("row_count"),
        "status",
    )
    return seeded.unionByName(built).unionByName(snapped).unionByName(tested)
