"""k-means clustering of vectors with exact integers, by the threshold algorithm.

Components are scaled and rounded down to integers, so sums and distances are
exact and a run gives the same clusters under any partitioning.

To find a vector's nearest centroid, each dimension keeps the centroids in the
order of their values.  From the vector's own value the lists are walked
outward, all dimensions in step.  Every centroid met is compared in full.  One
that was not met yet is at least as far as the current frontier in every
dimension, so the walk stops once the frontier's distances add up to more than
the best distance found, or all centroids were met.  "More than", since an equally near centroid with a
smaller number would win.

Vectors stay where they are: each round only moves one sum per cluster and
dimension from each task.  Vectors of another length, with null or non-finite
components or components beyond ``2**27`` after scaling (distances would
overflow) are left out.  With fewer vectors than clusters, every vector starts
one.  Repeated vectors count each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import saved

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
SCALE = 256
LARGEST = 1 << 27
#: Vectors compared at a time.
PART = 1024


class CentroidLists:
    """The centroids, and for each dimension their order by value."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable").T
        end = np.full((centroids.shape[1], 1), 1 << 29)  # farther than any component
        self.values = np.hstack([-end, np.sort(centroids, axis=0).T, end])

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest centroid and its squared distance; of equally near ones the smaller number."""
        parts = [self._nearest(vectors[at : at + PART]) for at in range(0, len(vectors), PART)]
        return np.concatenate([c for c, _ in parts]), np.concatenate([d for _, d in parts])

    def _nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, k = len(vectors), len(self.centroids)
        dimension = np.arange(vectors.shape[1])
        above = np.stack([np.searchsorted(v[1:-1], x) for v, x in zip(self.values, vectors.T)], axis=1) + 1
        below = above - 1
        cluster, best = np.zeros(n, "i8"), np.full(n, np.iinfo("i8").max)
        met = np.zeros((n, k), bool)
        walking = np.arange(n)
        while len(walking):
            x, low, high = vectors[walking], below[walking], above[walking]
            down, up = x - self.values[dimension, low], self.values[dimension, high] - x
            lower = down <= up
            frontier = np.where(lower, down, up)
            below[walking], above[walking] = low - lower, high + ~lower

            new = np.zeros((len(walking), k), bool)
            new[np.arange(len(walking))[:, None], self.order[dimension, np.where(lower, low, high) - 1]] = True
            at, found = np.nonzero(new & ~met[walking])
            met[walking] |= new
            apart = x[at] - self.centroids[found]
            distances = np.full(new.shape, np.iinfo("i8").max)
            distances[at, found] = np.einsum("ij,ij->i", apart, apart)
            nearest = distances.argmin(axis=1)
            distance = distances[np.arange(len(walking)), nearest]
            closer = (distance < best[walking]) | ((distance == best[walking]) & (nearest < cluster[walking]))
            cluster[walking] = np.where(closer, nearest, cluster[walking])
            best[walking] = np.where(closer, distance, best[walking])

            bound = np.einsum("ij,ij->i", frontier, frontier)
            walking = walking[(bound <= best[walking]) & ~met[walking].all(axis=1)]
        return cluster, best


def integer_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector`` of the vectors that can be clustered, as integers."""
    scaled = F.transform(vector_col, lambda x: x.cast("double") * scale)
    usable = F.forall("vector", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))  # NaN is greater than any number
    kept = table.select(F.col(id_col).cast("bigint").alias("vec_id"), scaled.alias("vector")).where(F.size("vector") == dimensions).where(usable)
    return kept.select("vec_id", F.transform("vector", lambda x: F.floor(x).cast("int")).alias("vector"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().astype("i8").reshape(len(batch), -1)


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose hashed ids come first; vectors without an id come last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    return np.array([r.vector for r in rows], "i8")


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; one without vectors stays."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, sums, counts = CentroidLists(centroids), np.zeros_like(centroids), np.zeros(len(centroids), "i8")
        for batch in batches:
            if len(batch):
                rows = _matrix(batch)
                cluster, _ = lists.nearest(rows)
                np.add.at(sums, cluster, rows)
                counts += np.bincount(cluster, minlength=len(counts))
        cluster, dimension = np.nonzero(np.broadcast_to(counts[:, None] > 0, sums.shape))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (cluster, dimension, sums[cluster, dimension], counts[cluster])], names=["cluster", "dimension", "total", "n"])

    sums = vectors.select("vector").mapInArrow(run, "cluster long, dimension long, total long, n long")
    moved = centroids.copy()
    for r in sums.groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        moved[r.cluster, r.dimension] = r.total // r.n
    return moved


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance`` of every vector."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = None
        for batch in batches:
            if len(batch):
                lists = lists or CentroidLists(centroids)
                cluster, distance = lists.nearest(_matrix(batch))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(run, "vec_id long, cluster int, distance long")


def cluster_vectors(table: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every usable vector of ``table`` (``vec_id, embedding``).

    Inertia is the sum of the squared distances, over the vector's cluster and over all.
    """
    vectors = saved(integer_vectors(table))
    centroids = first_centroids(vectors, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(vectors, centroids)
    placed = saved(assigned(vectors, centroids))
    digests = [(i, sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    inertia = {r.cluster: r.inertia for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    details = [(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in digests]
    known = table.sparkSession.createDataFrame(details, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")  # one row per cluster
