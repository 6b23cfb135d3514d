"""Repeated runs in one very long sequence, by a distributed suffix array.

Prefix doubling ranks the suffixes by their first 1, 2, 4, ... items until no
run of that length recurs.  Suffixes of equal rank are an interval of the suffix
array with at least that long a common prefix.  Exact common-prefix intervals
lie between two such lengths.  They are found by splitting each interval on
what follows its prefix, half as long a piece at a time; suffixes that go on
alike move into an interval of their own and leave one representative behind.
So all intervals together hold at most a few rows per suffix, however long or
frequent a run is, and every step is a join on positions or a combined
aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.session import new_work_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a table in the shared folder and read again.

    Unlike a checkpoint, which keeps the size estimate of its plan, a table has
    its true size.  Estimates multiply in joins, so those of repeated joins
    would soon be numbers of millions of digits.
    """
    folder = new_work_dir(df.sparkSession, "runs")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _ranked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Values of ``columns`` that several rows share, with numbers in their order."""
    shared = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return stored(
        shared.repartitionByRange(*columns).sortWithinPartitions(*columns).withColumn("rank", F.monotonically_increasing_id())
    )


def suffix_ranks(sequence: DataFrame) -> list[DataFrame]:
    """(pos, rank) by the first 1, 2, 4, ... items of each suffix of ``sequence`` (pos, line).

    From the second level on, ``left`` is the rank by the first half.
    Equal runs have equal ranks, and ranks order runs of one length.  Runs that
    occur once have none, and neither do runs across a gap in ``pos``.
    """
    ranks = _ranked(sequence, ["line"])
    levels = [stored(sequence.join(ranks, "line").select("pos", "rank"))]
    while True:
        left = levels[-1].select("pos", F.col("rank").alias("left"))
        right = levels[-1].select((F.col("pos") - (1 << len(levels) - 1)).alias("pos"), F.col("rank").alias("right"))
        pairs = stored(left.join(right, "pos"))
        ranks = _ranked(pairs, ["left", "right"])
        if ranks.isEmpty():
            return levels
        levels.append(stored(pairs.join(ranks, ["left", "right"]).select("pos", "left", "rank")))


def _members(levels: list[DataFrame], k: int) -> DataFrame:
    """Members of the intervals of level ``k``: single suffixes, and one for all that share the next level's prefix."""
    size, node = F.lit(1 << k).alias("lines"), F.col("rank").alias("node")
    alone = levels[k] if k + 1 == len(levels) else levels[k].join(levels[k + 1], "pos", "left_anti")
    members = alone.select(size, node, F.col("pos").alias("first"), F.lit(1).cast("long").alias("copies"))
    if k + 1 == len(levels):
        return members
    alike = levels[k + 1].groupBy("left", "rank").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("copies"))
    return members.union(alike.select(size, "left", "first", "copies"))


def prefix_tree(levels: list[DataFrame]) -> DataFrame:
    """(lines, node, first, copies): the parts of each common-prefix interval.

    An interval is named by its prefix's length and ``node``.  A part is a
    single suffix or a longer interval inside, given by its first position and
    its number of suffixes.
    """
    done, parts = [_members(levels, 0)], None
    for k in range(len(levels) - 2, -1, -1):
        entering = _members(levels, k + 1)
        parts = entering if parts is None else parts.union(entering)
        after = levels[k].select(F.col("pos").alias("after"), F.col("rank").alias("next"))
        parts = stored(
            parts.join(after, F.col("first") + F.col("lines") == F.col("after"), "left").drop("after")
        )
        # Stored, so that adaptive execution can split an interval with very many parts.
        alike = stored(
            parts.where("next is not null").groupBy("lines", "node", "next")
            .agg(F.min("first").alias("start"), F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("n"))
        )
        inner = parts.join(alike.where("n > 1").drop("copies", "n"), ["lines", "node", "next"])
        parts = reduce(
            DataFrame.union,
            [
                parts.where("next is null").drop("next"),
                alike.select("lines", "node", F.col("start").alias("first"), "copies"),
                inner.select((F.col("lines") + (1 << k)).alias("lines"), F.col("start").alias("node"), "first", "copies"),
            ],
        )
    if parts is not None:
        done.append(parts)
    return stored(reduce(DataFrame.union, done))


def prefix_intervals(tree: DataFrame) -> DataFrame:
    """(lines, node, start, copies): runs that occur ``copies`` times, first at ``start``, and do not all go on alike."""
    return stored(
        tree.groupBy("lines", "node")
        .agg(F.min("first").alias("start"), F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("parts"))
        .where("parts > 1").drop("parts")
    )


def maximal(intervals: DataFrame) -> DataFrame:
    """Those of ``intervals`` whose copies do not all follow the same item either."""
    longer = intervals.select((F.col("lines") - 1).alias("lines"), (F.col("start") + 1).alias("start"), "copies")
    return intervals.join(longer, ["lines", "start", "copies"], "left_anti")


def longest_earlier(tree: DataFrame, intervals: DataFrame) -> DataFrame:
    """(pos, lines): for each position, its longest run that also starts earlier, if there is one.

    A suffix is the first of ever longer intervals up to the one where an
    earlier suffix takes over; that interval's prefix is the run.
    """
    return (
        tree.join(intervals.select("lines", "node", "start"), ["lines", "node"])
        .where("first > start")
        .select(F.col("first").alias("pos"), "lines")
    )
