"""Joins of a large table to a lookup on a key that may be very unevenly spread.

A wholesale customer, a best-selling product or a bot session can hold a
large share of a table's rows; a plain shuffle join sends all of them to one
task.  :func:`skew_split_join` splits such keys explicitly:

1. Count rows per key (a partial aggregate, so each task ships one row per
   key it saw).  Keys with more than ``rows_per_split`` rows are hot; there
   are at most ``total rows / rows_per_split`` of them, which bounds the list
   that is collected once and broadcast.  With no hot key the join is a
   plain shuffle join.
2. Each row of a hot key gets a salt in ``[0, splits)``, with
   ``splits = ceil(rows / rows_per_split)``, from a hash of the whole row, so
   a retried task assigns the same salts.  Other rows get salt 0.
3. Only the lookup rows of hot keys are repeated once per salt; the join runs
   on (key, salt), so a hot key's rows spread over ``splits`` tasks of at most
   about ``rows_per_split`` rows each.

NULL keys never match, but they can still pile up in one partition, so they
are split the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows of one key that one join task should handle at most; a key with more
# rows is split.  About one shuffle partition of typical order-sized rows.
# A session can set its own value in the ``shopmart.hotKeyRows`` setting.
ROWS_PER_SPLIT = 1_000_000
HOT_KEY_ROWS_CONF = "shopmart.hotKeyRows"


def rows_per_split_of(spark) -> int:
    """The session's hot-key threshold, or :data:`ROWS_PER_SPLIT`."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(ROWS_PER_SPLIT)))


def hot_keys(df: DataFrame, key: str, rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Keys (NULL included) with more than ``rows_per_split`` rows, and their split counts."""
    return (
        df.groupBy(F.col(key).alias("__hot_key"))
        .agg(F.count(F.lit(1)).alias("__rows"))
        .where(F.col("__rows") > rows_per_split)
        .select("__hot_key", F.ceil(F.col("__rows") / F.lit(rows_per_split)).cast("int").alias("__splits"))
    )


def _plain_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str, extra_condition: Column | None
) -> DataFrame:
    renamed = lookup.withColumnRenamed(key, "__lookup_key")
    cond = F.col(key) == F.col("__lookup_key")
    if extra_condition is not None:
        cond = cond & extra_condition
    joined = facts.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.select(*facts.columns)
    return joined.select(*facts.columns, *[c for c in lookup.columns if c != key])


def skew_split_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    extra_condition: Column | None = None,
    rows_per_split: int | None = None,
) -> DataFrame:
    """``facts`` joined to ``lookup`` on ``key`` with hot keys split across tasks.

    Same rows as ``facts.join(lookup, key, how)`` (plus ``extra_condition``,
    which may refer to columns of both sides) for the inner, left outer,
    left semi and left anti joins, with the columns of ``facts`` first.
    ``lookup`` columns other than ``key`` must not clash with ``facts``
    columns.  The hot-key list is computed once and brought to the driver
    (its size is bounded as above); without hot keys this is a plain join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if rows_per_split is None:
        rows_per_split = rows_per_split_of(facts.sparkSession)
    hot_rows = hot_keys(facts, key, rows_per_split).collect()
    if not hot_rows:
        return _plain_join(facts, lookup, key, how, extra_condition)
    key_type = facts.schema[key].dataType
    hot = F.broadcast(
        facts.sparkSession.createDataFrame(
            [(r["__hot_key"], r["__splits"]) for r in hot_rows],
            T.StructType(
                [T.StructField("__hot_key", key_type), T.StructField("__splits", T.IntegerType())]
            ),
        )
    )
    fact_cols = facts.columns
    tagged = facts.join(hot, F.col(key).eqNullSafe(F.col("__hot_key")), "left")
    salted_facts = tagged.select(
        *fact_cols,
        F.when(
            F.col("__splits").isNotNull(),
            F.pmod(F.xxhash64(*[F.col(c) for c in fact_cols]), F.col("__splits")),
        )
        .otherwise(F.lit(0))
        .cast("int")
        .alias("__salt"),
    )
    renamed = lookup.withColumnRenamed(key, "__lookup_key")
    spread = renamed.join(hot, F.col("__lookup_key") == F.col("__hot_key"), "left").select(
        *[F.col(c) for c in renamed.columns],
        F.explode(
            F.when(
                F.col("__splits").isNotNull(), F.sequence(F.lit(0), F.col("__splits") - 1)
            ).otherwise(F.array(F.lit(0)))
        ).alias("__lookup_salt"),
    )
    cond = (F.col(key) == F.col("__lookup_key")) & (F.col("__salt") == F.col("__lookup_salt"))
    if extra_condition is not None:
        cond = cond & extra_condition
    joined = salted_facts.join(spread, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.select(*fact_cols)
    return joined.select(*fact_cols, *[c for c in lookup.columns if c != key])
