"""k-means over embeddings in whole numbers, which skips most distances by geometry.

Vectors are scaled and rounded down to integers, and so are centroids, so a
result never depends on the order in which rows are summed.

Each vector keeps two bounds: how far its own centroid is at most (upper) and
how far any other is at least (lower).  While upper < lower it cannot change
its cluster, and no distance is computed.  When centroids move, the bounds
loosen.  The usual loosening of the lower bound is the full way that a centroid
went; here each cluster is enclosed in a sphere around its centroid, and plane
geometry bounds how much nearer a moved centroid can have come to any point of
that sphere (:func:`approach`).  A centroid that moves sideways or away costs
the cluster little or nothing.  Vectors whose bounds meet are compared with
every centroid.

A round writes the vectors with their bounds to the shared folder, so a lost
executor costs one task of the running round; sums and radii per cluster are
the only numbers that reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.llm.vectors import matrix, whole_vectors
from shopmart.session import new_work_dir

# Scaled components are kept within this, so that squared distances fit 64 bits.
LARGEST = 1 << 27
# Relative room for rounding when two bounds are compared.
ROUNDING = 1e-9

_PART = pa.list_(
    pa.struct([("cluster", pa.int32()), ("members", pa.int64()), ("radius", pa.float64()), ("sums", pa.list_(pa.int64()))])
)
_STATE = (
    "vec_id {id}, embedding {vector}, cluster int, upper double, lower double, "
    "part array<struct<cluster int, members long, radius double, sums array<long>>>"
)


def approach(before: np.ndarray, after: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """[i, j]: how much nearer centroid j can have come to a point of the sphere of cluster i.

    Sphere i lies around ``before[i]`` with radius ``radii[i]``; centroid j
    went from ``before[j]`` to ``after[j]``.  Seen from the middle of that way,
    a point at angle a to its direction is nearer by the length of the way
    times cos(a) at most.  The plane through the way and the sphere's centre
    holds the smallest such angle: that of the centre less half the angle
    under which the sphere appears.
    """
    way = after - before
    length = np.linalg.norm(way, axis=1)
    sight = before[:, None, :] - (before + after)[None, :, :] / 2
    far = np.linalg.norm(sight, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        centre = np.arccos(np.clip(np.einsum("ijd,jd->ij", sight, way) / (far * length), -1, 1))
        half = np.arcsin(np.clip(radii[:, None] / far, 0, 1))
    nearest = np.where(far > radii[:, None], np.maximum(centre - half, 0), 0)
    return np.where(length > 0, length * np.maximum(np.cos(nearest), 0), 0)


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([((x - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def assign(
    x: np.ndarray, centroids: np.ndarray, own: np.ndarray, upper: np.ndarray, lower: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid (the smaller number of equally near ones) and tight bounds where the given ones met."""
    own, upper, lower = own.copy(), upper.copy(), lower.copy()

    def unsure() -> np.ndarray:
        return np.flatnonzero(upper * (1 + ROUNDING) >= lower * (1 - ROUNDING))

    rows = unsure()
    upper[rows] = np.sqrt(((x[rows] - centroids[own[rows]]) ** 2).sum(axis=1))
    rows = unsure()
    if len(rows):
        squares = squared_distances(x[rows], centroids)
        own[rows] = squares.argmin(axis=1)
        squares = np.sqrt(np.sort(squares, axis=1))
        upper[rows] = squares[:, 0]
        lower[rows] = squares[:, 1] if len(centroids) > 1 else np.inf
    return own, upper, lower


def _scaled(column: pa.Array, scale: int, dimensions: int) -> np.ndarray:
    return np.clip(np.floor(matrix(column, dimensions) * scale), -LARGEST, LARGEST).astype(np.int64)


def _parts(x: np.ndarray, own: np.ndarray, upper: np.ndarray) -> list[dict]:
    """Members, radius and component sums of each cluster within one batch."""
    found = []
    for cluster in np.unique(own):
        rows = own == cluster
        sums = x[rows].sum(axis=0).tolist()
        found.append({"cluster": int(cluster), "members": int(rows.sum()), "radius": float(upper[rows].max()), "sums": sums})
    return found


def _round(state: DataFrame, centroids: np.ndarray, drift: np.ndarray, loosening: np.ndarray, scale: int) -> DataFrame:
    """``state`` after one assignment; the first row of each batch carries the batch's sums."""
    schema = _STATE.format(id=state.schema["vec_id"].dataType.simpleString(), vector=state.schema["embedding"].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _scaled(batch.column(1), scale, centroids.shape[1])
            own, upper, lower = (batch.column(k).to_numpy(zero_copy_only=False) for k in (2, 3, 4))
            own, upper, lower = assign(x, centroids, own, upper + drift[own], lower - loosening[own])
            parts = pa.array([_parts(x, own, upper)] + [None] * (len(batch) - 1), _PART)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(own), pa.array(upper), pa.array(lower), parts],
                ["vec_id", "embedding", "cluster", "upper", "lower", "part"],
            )

    return state.select("vec_id", "embedding", "cluster", "upper", "lower").mapInArrow(run, schema)


def _moved(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centroids at the means of their vectors, rounded down, and the radius of each cluster before."""
    part = state.where("part is not null").select(F.explode("part").alias("part")).select("part.*")
    sums = part.select("cluster", "members", "radius", F.posexplode("sums").alias("at", "total"))
    after, radii = centroids.copy(), np.zeros(len(centroids))
    totals = sums.groupBy("cluster", "at").agg(F.sum("total").alias("total"), F.sum("members").alias("members"), F.max("radius").alias("radius"))
    for r in totals.collect():  # one row per centroid and component
        after[r.cluster, r.at] = r.total // r.members
        radii[r.cluster] = r.radius
    return after, radii


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def starting_vectors(vectors: DataFrame, count: int, seed: int) -> DataFrame:
    """``count`` of ``vectors`` in the order of a hash of the seed and their ids."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return vectors.orderBy(order, "embedding").limit(count)


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, scale: int = 1024, dimensions: int = 64, seed: int = 3
) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every whole vector.

    Takes rows (vec_id, embedding, ...); further columns are ignored.  Vectors
    that are null, of another length than ``dimensions`` or with a null or
    non-finite component are left out; rows that repeat an id are vectors of
    their own.  A component x counts as floor(``scale`` * x), within
    +-``LARGEST``.

    Clusters are numbered from 0 and start at vectors drawn by ``seed``; with
    fewer vectors than ``clusters`` there are as many clusters as vectors.
    ``rounds`` times every vector goes to its nearest centroid (ties: the
    smaller number) and every centroid to the mean of its vectors, rounded
    down; one without vectors stays.  A last assignment gives the result.
    Distances are squared; inertia is their sum.  An empty table gives an empty
    result.
    """
    spark = vectors.sparkSession
    vectors = whole_vectors(vectors, dimensions)
    first = starting_vectors(vectors, clusters, seed).toArrow().column("embedding").combine_chunks()
    centroids = _scaled(first, scale, dimensions)
    folder, stored = new_work_dir(spark, "clusters"), None
    # Bounds that tell nothing: every vector is compared with every centroid.
    state = vectors.select("*", F.lit(0).alias("cluster"), F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"))
    drift = loosening = np.zeros(max(1, len(centroids)))
    for step in range(rounds if len(centroids) else 0):
        path = f"{folder}/{step}"
        _round(state, centroids, drift, loosening, scale).write.parquet(path)
        if stored:
            _remove(spark, stored)
        stored, state = path, spark.read.parquet(path)
        after, radii = _moved(state, centroids)
        drift = np.linalg.norm(after - centroids, axis=1)
        nearer = approach(centroids.astype(float), after.astype(float), radii * (1 + ROUNDING))
        np.fill_diagonal(nearer, 0)
        centroids, loosening = after, nearer.max(axis=1)
        if not drift.any():  # further rounds would change nothing
            break

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _scaled(batch.column(1), scale, dimensions)
                own, upper, lower = (batch.column(k).to_numpy(zero_copy_only=False) for k in (2, 3, 4))
                own, _, _ = assign(x, centroids, own, upper + drift[own], lower - loosening[own])
                distance = ((x - centroids[own]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own), pa.array(distance)], ["vec_id", "cluster", "distance"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    state.select("vec_id", "embedding", "cluster", "upper", "lower").mapInArrow(
        measured, f"vec_id {id_type}, cluster int, distance long"
    ).write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame(
        [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
