"""Clustering vectors around centroids, each found by the threshold algorithm.

For every dimension the centroids are sorted by their value there.  A vector walks these
lists outward from its own values.  Centroids it meets are measured exactly; one it has not
met is at least as far in each dimension as the walk has come.  When those distances add up
to more than the best exact one, no other centroid can be nearer or as near.
Components are whole numbers, so results don't depend on the order of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import add_columns, stored

COMPONENTS, CLUSTERS, ROUNDS, SEED = 64, 16, 3, 1
#: Components are multiplied by this before they are rounded down.
SCALE = 64
#: Rounded components beyond this would overflow a distance and count as infinite.
LARGEST = 1 << 27
#: Vectors that walk at once; bounds a task's memory.
BLOCK = 2048
FAR = np.iinfo(np.int64).max


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each point (ties: the smaller) and its squared distance."""
    k, dims = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable").T
    values = np.take_along_axis(centroids.T, order, axis=1)
    each = np.arange(dims)
    best, number = np.full(len(points), FAR), np.full(len(points), k)
    active = np.arange(len(points))
    seen = np.zeros((len(points), k), bool)
    above = np.column_stack([np.searchsorted(values[d], points[:, d]) for d in each]) if len(points) else np.zeros((0, dims), np.int64)
    below = above - 1
    while len(active):
        x = points[active]
        down = np.where(below >= 0, x - values[each, np.maximum(below, 0)], FAR)
        up = np.where(above < k, values[each, np.minimum(above, k - 1)] - x, FAR)
        lower = down <= up
        met = order[each, np.where(lower, below, above)]
        frontier = np.where(lower, down, up)
        below, above = below - lower, above + ~lower
        fresh = np.zeros((len(active), k), bool)
        fresh[np.arange(len(active))[:, None], met] = True
        fresh &= ~seen[active]
        seen[active] |= fresh
        for c in np.flatnonzero(fresh.any(axis=0)):
            rows = active[fresh[:, c]]
            away = points[rows] - centroids[c]
            distance = np.einsum("ij,ij->i", away, away)
            nearer = (distance < best[rows]) | ((distance == best[rows]) & (c < number[rows]))
            best[rows[nearer]], number[rows[nearer]] = distance[nearer], c
        going = (np.einsum("ij,ij->i", frontier, frontier) <= best[active]) & ~seen[active].all(axis=1)
        active, below, above = active[going], below[going], above[going]
    return number, best


def blocks(batch: pa.RecordBatch, dims: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for start in range(0, batch.num_rows, BLOCK):
        part = batch.slice(start, BLOCK)
        yield part, part.column("point").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids at the rounded means of their vectors; those without vectors stay."""
    k, dims = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dims + 1), np.int64)
        for batch in batches:
            for _, block in blocks(batch, dims):
                number, _ = nearest(block, centroids)
                np.add.at(total, number, np.column_stack([block, np.ones(len(block), np.int64)]))
        cluster, column = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (cluster, column, total[cluster, column])], ["cluster", "dim", "total"])

    found = points.select("point").mapInArrow(sums, "cluster long, dim long, total long")
    total = np.zeros((k, dims + 1), np.int64)
    for row in found.groupBy("cluster", "dim").agg(F.sum("total").alias("total")).collect():  # k * (dims + 1) rows at most
        total[row["cluster"], row["dim"]] = row["total"]
    counts = total[:, dims:]
    return np.where(counts > 0, total[:, :dims] // np.maximum(counts, 1), centroids)


def whole_components(vector: Column, dims: int) -> Column:
    """The vector's components as whole numbers; null unless it has ``dims`` finite ones."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * SCALE) < LARGEST, F.lit(False)))
    return F.when((F.size(vector) == dims) & usable, scaled)


def with_clusters(
    vectors: DataFrame, dims: int = COMPONENTS, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of each vector, and the final centroids.

    Takes ``vec_id`` and ``embedding``.  Vectors that are null, of another length or with null,
    infinite or not-a-number components are left out.  The first centroids are the vectors with
    the smallest digests of seed and id; with fewer vectors than clusters there are fewer.
    Repeated rows are vectors of their own.
    """
    points = vectors.select("vec_id", whole_components(F.col("embedding"), dims).alias("point"))
    points = stored(points.where(F.col("point").isNotNull()), "points")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    chosen = points.orderBy(digest, "point").limit(clusters).collect()
    centroids = np.array([row["point"] for row in chosen], np.int64).reshape(-1, dims)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(points, centroids)

    def assigned(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list]]:
        for part, block in blocks(batch, dims):
            number, distance = nearest(block, centroids)
            yield part, [pa.array(number.astype(np.int32)), pa.array(distance)]

    return add_columns(points, "cluster int, distance long", assigned).drop("point"), centroids


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector's cluster and distance, the clusters' inertia and digests of their centroids."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding")
    found, centroids = with_clusters(vectors)
    found = stored(found, "clustered")
    inertia = {row["cluster"]: row["total"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [
        (number, inertia.get(number, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for number, centroid in enumerate(centroids.tolist())
    ]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
