"""Tables kept as numbered versions on plain Parquet.

Parquet cannot replace a table while a job reads it, so a job that updates a
table writes the next state as a new numbered folder (``v=000001``, ...) and
readers take the highest complete one.  Writing a version is an overwrite of
that one folder, so rewriting it after a failure or a replayed batch yields
the same state.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_versions(spark: SparkSession, root: str) -> list[int]:
    """Complete version numbers under ``root`` (those with a success marker), ascending."""
    hpath, fs = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        match = _VERSION.match(status.getPath().getName())
        if match and status.isDirectory():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(match.group(1)))
    return sorted(found)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:06d}"


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = list_versions(spark, root)
    return versions[-1] if versions else None


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame | None:
    """The given version, or the latest complete one; None when there is none."""
    if version is None:
        version = latest_version(spark, root)
        if version is None:
            return None
    return spark.read.parquet(version_path(root, version))


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as version ``version`` of the table at ``root``."""
    path = version_path(root, version)
    df.write.mode("overwrite").parquet(path)
    return path
