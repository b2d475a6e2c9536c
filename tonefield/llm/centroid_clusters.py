"""K-means over whole-number vectors with stored dot products.

Each vector is stored with its exact dot product with every centroid.  When a
centroid moves, only its changed components are multiplied with the vectors and added
to the stored products.  The nearest centroid then follows from the products and the
centroids' lengths alone.  All arithmetic is on integers, so the result does not
depend on the order or the partitions of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonefield.llm.scratch import Scratch

# Squared distances of up to 64 components below this fit into 64 bits.
LARGEST_COMPONENT = 1 << 27
_STATE = "id long, vector array<int>, products array<long>, cluster int, distance long"


def centroid_clusters(vectors: DataFrame, order: Column, clusters: int, rounds: int, dimensions: int = 64,
                      scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per kept vector: ``id_col, cluster, distance, cluster_inertia, inertia, centroid_sha256``.

    Vectors with exactly ``dimensions`` components, all finite, are kept, and each
    component x becomes floor(scale * x).  The first ``clusters`` vectors by ``order``
    (ties by components) are the starting centroids.  Each round assigns every vector to
    its nearest centroid (ties: the smaller number) and moves each centroid to the floor
    of its vectors' mean; one without vectors stays.  A last assignment follows.

    Null vectors are dropped.  Rows with a null or repeated id count as rows of their own.
    With fewer vectors than ``clusters`` each is a centroid, and an empty table gives an
    empty result.  Components of 2^27 or more after scaling raise an error.  Other columns
    are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "centroid-clusters")
    vector = F.col(vector_col)
    kept = vectors.where((F.size(vector) == dimensions) & F.forall(vector, _finite)).select(
        F.col(id_col).cast("long").alias("id"), order.alias("order"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    starts = kept.orderBy(F.col("order").asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([row.vector for row in starts], np.int64).reshape(-1, dimensions)
    fresh = kept.withColumn("products", F.array_repeat(F.lit(0).cast("long"), len(centroids)))
    state = scratch.store(_assigned(fresh, np.zeros_like(centroids), centroids), "assigned")
    for _ in range(rounds):
        moved = _moved(state, centroids)
        if (moved == centroids).all():
            break
        previous, state = state, scratch.store(_assigned(state, centroids, moved), "assigned")
        scratch.drop(previous)
        centroids = moved

    inertia = dict(state.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    about = vectors.sparkSession.createDataFrame(
        [(i, inertia.get(i), sum(inertia.values()), digest) for i, digest in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))


def _assigned(state: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """The state after centroids moved from ``before`` to ``after``."""
    change = after - before
    changes = [(i, np.flatnonzero(row), row[row != 0]) for i, row in enumerate(change) if row.any()]
    lengths = (after * after).sum(axis=1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch["vector"]).astype(np.int64)
            if np.abs(x).max(initial=0) >= LARGEST_COMPONENT:
                raise ValueError(f"vector components of {LARGEST_COMPONENT} or more after scaling")
            products = _matrix(batch["products"]).copy()
            for i, places, by in changes:
                products[:, i] += x[:, places] @ by
            distances = lengths - 2 * products
            nearest = distances.argmin(axis=1)
            distance = (x * x).sum(axis=1) + distances[np.arange(len(x)), nearest]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], _lists(x.astype(np.int32)), _lists(products), pa.array(nearest.astype(np.int32)), pa.array(distance)],
                ["id", "vector", "products", "cluster", "distance"])

    return state.select("id", "vector", "products").mapInArrow(assign, _STATE)


def _moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            cluster, x = batch["cluster"].to_numpy(), _matrix(batch["vector"]).astype(np.int64)
            present, place = np.unique(cluster, return_inverse=True)
            sums = np.zeros((len(present), x.shape[1]), np.int64)
            np.add.at(sums, place, x)
            yield pa.RecordBatch.from_arrays(
                [pa.array(present), pa.array(np.bincount(place)), _lists(sums)], ["cluster", "n", "sums"])

    sums = (state.select("cluster", "vector").mapInArrow(add_up, "cluster int, n long, sums array<long>")
            .select("cluster", "n", F.posexplode("sums").alias("place", "value"))
            .groupBy("cluster", "place").agg(F.sum("value").alias("value"), F.sum("n").alias("n")))
    moved = centroids.copy()
    for row in sums.collect():  # one row for each centroid and dimension
        moved[row.cluster, row.place] = row.value // row.n
    return moved


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))
