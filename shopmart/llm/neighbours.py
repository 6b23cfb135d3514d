"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table of the index cuts space into buckets: each of its hashes projects a
vector on a random Gaussian direction and rounds to a slot of fixed width.  A
neighbour often lies in a bucket beside the query's own, so a query visits
buckets in the order of their chance to hold a vector at a given distance, and
goes on until all tables together would miss it with a chance of ``1 - recall``
at most (:meth:`Tables.visits`).  The distance is the query's own: that of the
k-th neighbour found so far, first in a bounded sample, then in the query's
own buckets.  So a query among close copies visits few buckets, and one
without near neighbours as many as it takes.

Candidates of all tables are merged and ranked by their exact distance.  Nothing
is cut off: a bucket that holds very many vectors, or that very many queries
visit, is compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shopmart.llm.vectors import matrix, whole_vectors
from shopmart.session import reliable_checkpoint

# Vectors that set the centre and scale of the hashes and the first distances.
SAMPLE = 4096
# Rows of one bucket that one task compares at a time.
BLOCK = 2048
# Slots per hash; what lies further out belongs to the outermost.
SLOTS = 8
# Chance below which a slot or bucket is not worth listing.
FAINT = 1e-5

_FOUND = "query_id long, vec_id long, score double"


def _below(z: np.ndarray) -> np.ndarray:
    """Normal distribution function, to about seven digits."""
    t = 1 / (1 + 0.2316419 * np.abs(z))
    tail = np.exp(-z * z / 2) / np.sqrt(2 * np.pi) * t * (
        0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429)))
    )
    return np.where(z > 0, 1 - tail, tail)


@dataclass(frozen=True)
class Tables:
    """Random directions and slots of every table; a bucket is one number, table included."""

    directions: np.ndarray  # table, component, hash
    offsets: np.ndarray  # table, hash
    centre: np.ndarray
    width: float

    @classmethod
    def fitted(cls, sample: np.ndarray, tables: int, hashes: int, width: float, seed: int) -> Tables:
        rng = np.random.default_rng(seed)
        centre = sample.mean(axis=0)
        spread = float(np.median(np.linalg.norm(sample - centre, axis=1))) or 1.0
        directions = rng.normal(size=(tables, sample.shape[1], hashes))
        return cls(directions, rng.uniform(-0.5, 0.5, size=(tables, hashes)), centre, width * spread)

    def buckets(self, x: np.ndarray) -> np.ndarray:
        """Row by table: the bucket of each vector."""
        found = []
        for table, (directions, offsets) in enumerate(zip(self.directions, self.offsets)):
            slots = np.floor(np.clip((x - self.centre) @ directions / self.width + offsets, -SLOTS, SLOTS)) + SLOTS // 2
            found.append(self._number(table, np.clip(slots, 0, SLOTS - 1).astype(np.int64)))
        return np.stack(found, axis=1)

    @staticmethod
    def _number(table: int, slots: np.ndarray) -> np.ndarray:
        number = np.full(slots.shape[:-1], table, dtype=np.int64)
        for k in range(slots.shape[-1]):
            number = number * SLOTS + slots[..., k]
        return number

    def visits(self, query: np.ndarray, distance: float, recall: float) -> np.ndarray:
        """Buckets to visit for neighbours at ``distance``, likeliest first within each table.

        A neighbour's projection is normal around a part of the query's own:
        vectors spread around the centre, so one at some distance from the
        query tends to lie further in than the query.
        """
        own = float(((query - self.centre) ** 2).sum())
        size = max(own, distance**2 - own)
        shared = (size + own - distance**2) / 2
        pull = shared / own if own > 0 else 0.0
        spread = max(np.sqrt(max(size - pull * shared, 0)) / self.width, 1e-9)
        share = 1 - (1 - recall) ** (1 / len(self.directions))
        edges = np.arange(SLOTS + 1) - SLOTS // 2
        found = []
        for table, (directions, offsets) in enumerate(zip(self.directions, self.offsets)):
            middle = pull * ((query - self.centre) @ directions) / self.width + offsets
            below = _below((edges[None, :] - middle[:, None]) / spread)
            below[:, 0], below[:, -1] = 0, 1
            chance, number = np.ones(1), np.full(1, table, dtype=np.int64)
            for slots in np.diff(below, axis=1):
                chance, number = np.outer(chance, slots).ravel(), (number[:, None] * SLOTS + np.arange(SLOTS)).ravel()
                listed = chance > FAINT * chance.max()
                chance, number = chance[listed], number[listed]
            order = np.argsort(-chance, kind="stable")
            found.append(number[order[: np.searchsorted(np.cumsum(chance[order]), share) + 1]])
        return np.concatenate(found)


def _closest(queries: np.ndarray, ids: np.ndarray, bounds: np.ndarray, x: np.ndarray, x_ids: np.ndarray, k: int) -> Iterator[tuple]:
    """(row of the query, ids, distances) of its nearest rows of ``x`` within its bound.

    More than ``k`` come back where several are equally far as the last.
    """
    norms = (x**2).sum(axis=1)
    for start in range(0, len(queries), 256):
        part = queries[start : start + 256]
        own = (part**2).sum(axis=1)[:, None]
        rough = np.maximum(own + norms - 2 * part @ x.T, 0)
        rough[ids[start : start + 256, None] == x_ids] = np.inf
        room = 1e-9 * (own + norms)  # rounding of the products
        limit = np.square(bounds[start : start + 256])[:, None]
        if len(x) > k:
            limit = np.minimum(limit, np.partition(rough + room, k - 1, axis=1)[:, k - 1 : k])
        near = (rough - 2 * room <= limit) & np.isfinite(rough)
        for row in np.flatnonzero(near.any(axis=1)):
            at = np.flatnonzero(near[row])
            yield start + row, x_ids[at], np.sqrt(((x[at] - part[row]) ** 2).sum(axis=1))


def _found(parts: Iterator[tuple], ids: np.ndarray) -> pa.Table:
    parts = list(parts)
    columns = [
        np.concatenate([np.full(len(near), ids[row]) for row, near, _ in parts] or [np.empty(0, np.int64)]),
        np.concatenate([near for _, near, _ in parts] or [np.empty(0, np.int64)]),
        np.concatenate([scores for *_, scores in parts] or [np.empty(0)]),
    ]
    return pa.table([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest different vectors of each query."""
    once = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy("score", "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k)


def _in_sample(queries: DataFrame, sample: np.ndarray, sample_ids: np.ndarray, k: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x, ids = matrix(batch.column(1), sample.shape[1]), batch.column(0).to_numpy()
                near = _closest(x, ids, np.full(len(x), np.inf), sample, sample_ids, k)
                yield from _found(near, ids).to_batches()

    return queries.select("vec_id", "embedding").mapInArrow(run, _FOUND)


def _bounded(queries: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """``queries`` with the distance of the k-th neighbour in ``found``; infinite if there are fewer."""
    last = _ranked(found, k).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))
    return queries.join(last, "vec_id", "left").fillna(float("inf"), ["bound"])


def _visiting(queries: DataFrame, tables: Tables, recall: float | None) -> DataFrame:
    """One row per query and bucket: its own buckets, or with ``recall`` all others worth a visit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), len(tables.centre))
            home = tables.buckets(x)
            bounds = batch.column(2).to_numpy()
            for start in range(0, len(x), 64):
                some = range(start, min(start + 64, len(x)))
                if recall is None:
                    visits = [home[row] for row in some]
                else:
                    visits = [np.setdiff1d(tables.visits(x[row], bounds[row], recall), home[row]) for row in some]
                rows = pa.array(np.repeat(some, [len(v) for v in visits]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(visits)), *(batch.column(k).take(rows) for k in range(3))],
                    ["bucket", "vec_id", "embedding", "bound"],
                )

    vector = queries.schema["embedding"].dataType.simpleString()
    finite = queries.select("vec_id", "embedding", "bound").where(F.col("bound") < float("inf"))
    return finite.mapInArrow(run, f"bucket long, vec_id long, embedding {vector}, bound double")


def _indexed(vectors: DataFrame, tables: Tables) -> DataFrame:
    """One row per vector and table, with its bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket in tables.buckets(matrix(batch.column(1), len(tables.centre))).T:
                yield pa.RecordBatch.from_arrays([pa.array(bucket), *batch.columns], ["bucket", "vec_id", "embedding"])

    vector = vectors.schema["embedding"].dataType.simpleString()
    return vectors.mapInArrow(run, f"bucket long, vec_id long, embedding {vector}")


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    """Buckets with over ``BLOCK`` rows and their number of blocks; the slots bound how many buckets there are."""
    counts = rows.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK)).cast("int").alias(name))
    return F.broadcast(counts.where(F.col(name) > 1))


def _met(index: DataFrame, visiting: DataFrame, dimensions: int, k: int) -> DataFrame:
    """Vectors that a query meets in its buckets and that are no further than its bound."""
    index_blocks, query_blocks = _blocks(index, "index_blocks"), _blocks(visiting, "query_blocks")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row goes to one block of its own side, with every block of the other."""
        rows = rows.join(index_blocks, "bucket", "left").join(query_blocks, "bucket", "left").fillna(1, [own, other])
        return (
            rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
            .groupBy("bucket", "index_blocks", "query_blocks")
        )

    def compare(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(vectors) or not len(queries):
            return _found(iter(()), np.empty(0, np.int64))
        x, q = (matrix(t.column("embedding").combine_chunks(), dimensions) for t in (vectors, queries))
        ids, bounds = queries.column("vec_id").to_numpy(), queries.column("bound").to_numpy()
        return _found(_closest(q, ids, bounds, x, vectors.column("vec_id").to_numpy(), k), ids)

    return dealt(index, "index_blocks", "query_blocks").cogroup(dealt(visiting, "query_blocks", "index_blocks")).applyInArrow(compare, _FOUND)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.9,
    dimensions: int = 64,
    tables: int = 4,
    hashes: int | None = None,
    width: float = 1.5,
    seed: int = 7,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest of ``vectors`` to each of ``queries``.

    Both tables have rows (vec_id, embedding, ...); further columns are
    ignored.  ``score`` is the Euclidean distance, ties go to the smaller id,
    and a vector with the query's own id is no neighbour.  A query gets all
    vectors if there are ``k`` or fewer.  Vectors that are null, zero, of
    another length than ``dimensions`` or hold a null or non-finite component
    take no part; rows that share an id count as one vector, as far as its
    nearest row.  An empty table gives an empty result.

    ``recall`` is the share of true neighbours that a query is expected to
    find.  ``hashes`` per table default to a number that grows with the
    logarithm of the table.  The hashes are scaled to ``SAMPLE`` vectors; all
    vectors are indexed.
    """
    usable = F.exists("embedding", lambda x: x != 0)
    vectors, queries = (
        whole_vectors(t, dimensions).where(usable).withColumn("vec_id", F.col("vec_id").cast("long")).where("vec_id is not null")
        for t in (vectors, queries)
    )
    rows = vectors.count()
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    sample_ids, sample = sample.column("vec_id").to_numpy(), matrix(sample.column("embedding").combine_chunks(), dimensions)
    found = reliable_checkpoint(_in_sample(queries, sample, sample_ids, k))
    if rows > len(sample):
        hashes = hashes or int(np.clip(np.log(rows / BLOCK) / np.log(3), 4, 8))
        fitted = Tables.fitted(sample, tables, hashes, width, seed)
        index = _indexed(vectors, fitted)
        for visited in (None, recall):
            visiting = reliable_checkpoint(_visiting(_bounded(queries, found, k), fitted, visited))
            found = reliable_checkpoint(found.union(_met(index, visiting, dimensions, k)))
    return _ranked(found, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
