"""Clusters of vectors around centroids, with nearest centroids found by the threshold algorithm.

For every dimension the centroids are listed by their component.  From a vector's own value the
list is walked outward; each step shows the next nearest centroid in that dimension, whose exact
distance is then taken.  A centroid not shown yet is at least as far as the last steps of all
dimensions together, so the walk ends once that sum is over the best exact distance.

Components are whole numbers, so that sums and means do not depend on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from meteostream.llm.storage import stored
from meteostream.sources.tables import read_table

DIMENSIONS = 64
CENTROIDS = 16
ROUNDS = 3
SCALE = 64
SEED = 1
# Squared distances over all dimensions stay below 2**63 within these bounds.
FARTHEST = 2**27


def _outward(values: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centroids by rising distance from each distinct value in one dimension, those distances, and each value's row."""
    distinct, at = np.unique(values, return_inverse=True)
    order = np.argsort(column, kind="stable")
    ranked = column[order]
    right = np.searchsorted(ranked, distinct)
    left, n = right - 1, len(column)
    walk = np.empty((len(distinct), n), dtype=np.int16)
    far = np.empty((len(distinct), n), dtype=np.int64)
    top = np.iinfo(np.int64).max
    for step in range(n):
        below = np.where(left >= 0, distinct - ranked[np.maximum(left, 0)], top)
        above = np.where(right < n, ranked[np.minimum(right, n - 1)] - distinct, top)
        down = below <= above
        walk[:, step] = order[np.where(down, left, np.minimum(right, n - 1))]
        far[:, step] = np.where(down, below, above)
        left, right = left - down, right + ~down
    return walk, far, at


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; ties go to the smaller number."""
    rows, k = len(vectors), len(centroids)
    best = np.full(rows, np.iinfo(np.int64).max)
    number = np.full(rows, k)
    if not rows:
        return number, best
    walks = [_outward(vectors[:, d], centroids[:, d]) for d in range(vectors.shape[1])]
    seen = np.zeros((rows, k), dtype=bool)
    going = np.arange(rows)
    for step in range(k):
        frontier = np.zeros(len(going), dtype=np.int64)
        shown = np.zeros((len(going), k), dtype=bool)
        each = np.arange(len(going))
        for walk, far, at in walks:
            value = at[going]
            shown[each, walk[value, step]] = True
            frontier += far[value, step] ** 2
        new = shown & ~seen[going]
        seen[going] |= shown
        for c in range(k):
            some = going[new[:, c]]
            away = vectors[some] - centroids[c]
            distance = np.einsum("ij,ij->i", away, away)
            nearer = (distance < best[some]) | ((distance == best[some]) & (c < number[some]))
            best[some[nearer]], number[some[nearer]] = distance[nearer], c
        # On a tie an unseen centroid with a smaller number could still win, so only a larger sum ends the walk.
        going = going[(frontier <= best[going]) & ~seen[going].all(axis=1)]
        if not len(going):
            break
    return number, best


def _whole_components(dimensions: int, scale: int):
    """Keeps complete, finite vectors and rounds their scaled components down."""
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            full = np.flatnonzero(np.asarray(pc.fill_null(pc.list_value_length(vectors), -1)) == dimensions)
            batch = batch.take(pa.array(full))
            parts = batch.column(1).flatten()
            x = np.asarray(parts.cast(pa.float64()).fill_null(np.nan)).reshape(-1, dimensions)
            kept = np.flatnonzero(np.isfinite(x).all(axis=1))
            cells = np.clip(np.floor(scale * x[kept]), -FARTHEST, FARTHEST).astype("<i4")
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(kept)), pa.array([c.tobytes() for c in cells], pa.binary())],
                                             ["vec_id", "cells"])
    return whole


def _vectors(cells: pa.Array, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(cells.to_pylist()), "<i4").reshape(-1, dimensions).astype(np.int64)


def _next_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Floored means of the vectors nearest to each centroid.  Tasks hand on one sum a centroid and dimension."""
    k, dimensions = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, dimensions), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for batch in batches:
            x = _vectors(batch.column(0), dimensions)
            number, _ = nearest_centroids(x, centroids)
            total += np.stack([x[number == c].sum(axis=0) for c in range(k)])
            count += np.bincount(number, minlength=k)
        at = np.repeat(np.arange(k), dimensions)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(np.tile(np.arange(dimensions), k), pa.int32()),
                                          pa.array(total.ravel()), pa.array(count[at])], ["cluster", "dimension", "total", "n"])

    summed = (vectors.select("cells").mapInArrow(sums, "cluster int, dimension int, total long, n long").groupBy("cluster", "dimension")
              .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).where("n > 0").collect())
    moved = centroids.copy()
    for r in summed:
        moved[r.cluster, r.dimension] = int(r.total) // r.n
    return moved


def cluster_vectors(vectors: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
                    scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid`` for every usable vector.

    Vectors with another number of components, or with one that is null, infinite or not a number,
    are left out.  Components are multiplied by ``scale`` and rounded down, and count as 2**27 at
    most.  The first centroids are the vectors whose ids have the smallest digests; a null id counts
    as an empty one, and repeated rows are vectors of their own.  With fewer vectors there are fewer
    centroids.  An inertia that does not fit in 64 bits is null.
    """
    spark = vectors.sparkSession
    kept = stored(vectors.select(vectors["vec_id"].cast("long").alias("vec_id"), vectors["embedding"].cast("array<double>").alias("cells"))
                  .mapInArrow(_whole_components(dimensions, scale), "vec_id long, cells binary"), "vectors")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(digest, "vec_id", "cells").limit(centroids).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    middle = np.stack([np.frombuffer(r.cells, "<i4") for r in first]).astype(np.int64)
    for _ in range(rounds):
        middle = _next_centroids(kept, middle)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = nearest_centroids(_vectors(batch.column(1), dimensions), middle)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(number, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = stored(kept.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}

    def fitting(x: int) -> int | None:
        return x if x < 2**63 else None

    clusters = spark.createDataFrame([(c, fitting(x), fitting(sum(inertia.values())), middle[c].tolist()) for c, x in inertia.items()],
                                     "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of all embeddings, each with the digest of its centroid."""
    found = cluster_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
