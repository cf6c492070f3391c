"""Cluster vectors around centroids, in integers from start to end, so that every run gives the same clusters.

Each vector carries its dot product with every centroid. When a centroid moves, only the components that changed
are multiplied again; the nearest centroid then follows from the dot products alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.storage import Rewritten, stored

LARGEST = 1 << 27  # of a scaled component; squared distances over 64 of them fit 64 bits
STATE = "vec_id long, vector array<int>, dots array<long>, cluster int, distance long"
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def integer_vectors(embeddings: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id, vector``: the floor of each component times ``scale``.

    Vectors that are null, have another number of components, or hold a null, non-finite or too large one
    (beyond LARGEST once scaled) are left out.
    """
    scaled = F.transform("embedding", lambda x: F.col("scale") * x.cast("double"))
    usable = F.forall("scaled", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))  # NaN counts as larger than any number
    return (
        embeddings.where(F.size("embedding") == dimensions)
        .select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.lit(float(scale)).alias("scale"))
        .select("vec_id", scaled.alias("scaled"))
        .where(usable)
        .select("vec_id", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("vector"))
    )


def first_centroids(vectors: DataFrame, clusters: int, salt: str) -> np.ndarray:
    """The vectors whose salted ids have the smallest SHA-256, in that order; rows without an id come last."""
    draw = F.sha2(F.concat(F.lit(f"{salt}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    rows = vectors.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()
    return np.array([r.vector for r in rows], np.int64)


def moved_dots(dots: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> np.ndarray:
    """``dots`` (vectors by centroids) after each centroid moved by its row of ``change``."""
    dots = dots.copy()
    for k, by in enumerate(change):
        at = np.flatnonzero(by)
        if len(at):
            dots[:, k] += vectors[:, at] @ by[at]
    return dots


def _reassigned(state: DataFrame, centroids: np.ndarray, change: np.ndarray) -> DataFrame:
    """``state`` with dot products, nearest centroid and squared distance after the centroids moved by ``change``."""
    norms = (centroids**2).sum(axis=1)

    def reassign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            vectors = batch.column("vector").flatten().to_numpy().reshape(n, -1).astype(np.int64)
            dots = moved_dots(batch.column("dots").flatten().to_numpy().reshape(n, -1), vectors, change)
            apart = norms - 2 * dots
            cluster = apart.argmin(axis=1)  # the first of equals
            distance = (vectors**2).sum(axis=1) + apart[np.arange(n), cluster]
            ends = np.arange(n + 1, dtype=np.int32) * len(centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.ListArray.from_arrays(pa.array(ends), pa.array(dots.ravel())),
                 pa.array(cluster.astype(np.int32)), pa.array(distance)],
                ["vec_id", "vector", "dots", "cluster", "distance"],
            )

    return state.mapInArrow(reassign, STATE)


def _moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; one without vectors stays."""
    dimensions = centroids.shape[1]
    sums = state.groupBy("cluster").agg(F.count("*").alias("n"), F.array(*[F.sum(F.col("vector")[j]) for j in range(dimensions)]).alias("sums"))
    moved = centroids.copy()
    for row in sums.collect():  # one row a cluster
        moved[row.cluster] = [s // row.n for s in row.sums]
    return moved


def cluster_vectors(
    embeddings: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, salt: str = "3"
) -> DataFrame:
    """``vec_id, cluster, distance`` with the squared distances summed by cluster and over all, and a digest of the centroid.

    ``embeddings(vec_id, embedding)``; other columns are ignored. See ``integer_vectors`` for the vectors left out. Rows
    that repeat an id are vectors of their own. With fewer vectors than ``clusters`` each starts a cluster; without any,
    the result is empty. A sum of distances beyond 64 bits is null.

    Each round writes vectors and dot products to the shared folder, so a lost executor costs its tasks of that round alone.
    """
    spark = embeddings.sparkSession
    vectors = integer_vectors(embeddings, dimensions, scale)
    centroids = first_centroids(vectors, clusters, salt)
    if not len(centroids):
        return spark.createDataFrame([], RESULT)
    zeros = F.array_repeat(F.lit(0).cast("long"), len(centroids))
    state = vectors.select("vec_id", "vector", zeros.alias("dots"))
    change, versions = centroids, Rewritten("dot-products")
    for left in range(rounds, -1, -1):
        state = versions.write(_reassigned(state, centroids, change))
        moved = _moved(state, centroids) if left else centroids
        change = moved - centroids
        if not change.any():  # every later round would repeat this one
            break
        centroids = moved
    assigned = stored(state.select("vec_id", "cluster", "distance"), "clusters")
    versions.remove(spark)
    inertia = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    by_cluster = {r.cluster: r.inertia for r in inertia}
    total = None if None in by_cluster.values() else sum(by_cluster.values())
    if total is not None and total >= 1 << 63:
        total = None
    about = F.array(*[
        F.struct(F.lit(by_cluster.get(k)).cast("long").alias("inertia"), F.lit(digest).alias("digest")) for k, digest in enumerate(digests)
    ])[F.col("cluster")]
    return assigned.select(
        "vec_id", "cluster", "distance", about["inertia"].alias("cluster_inertia"),
        F.lit(total).cast("long").alias("inertia"), about["digest"].alias("centroid_sha256"),
    )
