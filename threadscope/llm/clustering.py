"""Clustering of vectors around centroids in exact integers, with lookup tables for distances.

Components are scaled and rounded down to integers. For the vectors at hand, a table holds the
squared difference of every occurring value of a dimension to every centroid, and a distance is
the sum of one entry per dimension. All sums are exact, so the result does not depend on how
the vectors are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm.tables import table, written

LARGEST = 1 << 27        # of a scaled component, so that 64 squared differences fit into 64 bits
_BLOCK = 4096


def integer_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Columns vec_id and cells: floor(scale * x) of every component x."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(pc.list_value_length(batch.column(1)), dimensions))
            numbers = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimensions)
            cells = np.floor(scale * numbers)
            whole = (np.isfinite(numbers) & (np.abs(cells) <= LARGEST)).all(axis=1)
            flat = pa.array(cells[whole].astype(np.int32).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(whole)), pa.ListArray.from_arrays(pa.array(np.arange(whole.sum() + 1, dtype=np.int32) * dimensions), flat)],
                ["vec_id", "cells"])

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(convert, "vec_id long, cells array<int>")


def distances(cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, vectors by centroids, gathered from one table per dimension."""
    total = np.zeros((len(cells), len(centroids)), np.int64)
    for values, centres in zip(cells.T, centroids.T):
        occurring, at = np.unique(values, return_inverse=True)
        total += ((occurring[:, None].astype(np.int64) - centres) ** 2)[at]
    return total


def _nearest(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, nearest centroids (the first of equal ones) and distances, block by block."""
    for batch in batches:
        for start in range(0, len(batch), _BLOCK):
            part = batch.slice(start, _BLOCK)
            cells = part.column(1).flatten().to_numpy().reshape(len(part), -1)
            far = distances(cells, centroids)
            near = far.argmin(axis=1)
            yield part.column(0), cells, near, far[np.arange(len(part)), near]


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids at the rounded-down means of their vectors; those without any stay."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, cells, near, _ in _nearest(batches, centroids):
            for c in np.unique(near):
                count[c] += (near == c).sum()
                total[c] += cells[near == c].sum(axis=0, dtype=np.int64)
        cluster, dimension = np.nonzero(np.broadcast_to(count[:, None] > 0, total.shape))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (cluster, dimension, count[cluster], total[cluster, dimension])],
                                         ["cluster", "dimension", "n", "total"])

    sums = rows.mapInArrow(add_up, "cluster long, dimension long, n long, total long").groupBy("cluster", "dimension").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    moved = centroids.copy()
    for r in sums.collect():
        moved[r.cluster, r.dimension] = int(r.total) // r.n
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64,
                    seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to k centroids that `rounds` rounds of averaging have moved.

    `vectors` has vec_id and embedding, an array of numbers. Returns rows vec_id, cluster and
    distance (squared, in scaled integers), and the centroids. They start at the vectors whose
    vec_id has the smallest SHA-256 together with the seed. Only centroids reach the driver.

    Left out are vectors that are null, of another length, hold a null or non-finite component, or
    one beyond 2**27 after scaling. With fewer than k vectors there are fewer centroids; with
    none the result is empty. Repeated rows count each time; a null vec_id is read as empty text.
    """
    rows = written(integer_vectors(vectors, dimensions, scale))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(draw, "cells").limit(k).select("cells").collect()
    centroids = np.array([r.cells for r in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if first else 0):
        centroids = _moved(rows, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, near, far in _nearest(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(near.astype(np.int32)), pa.array(far)], ["vec_id", "cluster", "distance"])

    return written(rows.mapInArrow(assign, "vec_id long, cluster int, distance long")), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with the cluster's summed distance and a digest of its centroid."""
    rows, centroids = cluster_vectors(table(spark, folder, "embeddings"))
    sums = {r.cluster: r.total for r in rows.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = lambda c: hashlib.sha256(",".join(str(x) for x in centroids[c]).encode()).hexdigest()
    clusters = spark.createDataFrame([(c, n, sum(sums.values()), digest(c)) for c, n in sums.items()],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
