"""Cluster whole-number vectors around centroids, with the threshold algorithm as nearest-centroid search.

For each dimension the centroids stand in a sorted list.  A vector walks every list outward from its
own value, always to the nearer neighbour, and each centroid that it meets for the first time gets
its exact distance.  A centroid that no list has shown yet is at least as far away in every
dimension as the list's frontier, so the walk ends once the frontiers' summed squares strictly
exceed the best exact distance; equal distances are still looked for, because ties go to the
smaller number.

Spark spreads the vectors; a round sends only sums per cluster and dimension to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Numbers that one step of the search holds per array, about.
BLOCK = 1 << 16
#: Squared distances of vectors with larger components would not fit into 64 bits.
LARGEST = 1 << 26


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; ties go to the smaller number."""
    rows = max(1, BLOCK // max(centroids.shape))
    found = [_walk(vectors[start:start + rows], centroids) for start in range(0, len(vectors), rows)]
    numbers, distances = zip(*found, strict=True) if found else ([np.zeros(0, np.int64)],) * 2
    return np.concatenate(numbers), np.concatenate(distances)


def _walk(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    k, width = centroids.shape
    lists = np.argsort(centroids, axis=0, kind="stable").T  # per dimension, the centroids by value
    far = np.iinfo(np.int64).max
    values = np.pad(np.take_along_axis(centroids.T, lists, axis=1), ((0, 0), (1, 1)), constant_values=4 * LARGEST)
    values[:, 0] *= -1
    above = np.stack([np.searchsorted(values[d], vectors[:, d]) for d in range(width)], axis=1)
    below, dimension = above - 1, np.arange(width)
    exact = np.full((len(vectors), k), far)
    active = np.arange(len(vectors))
    for _ in range(k):
        own = vectors[active]
        down, up = own - values[dimension, below], values[dimension, above] - own
        nearer = down <= up
        met = lists[dimension, np.where(nearer, below, above) - 1]
        below, above = below - nearer, above + ~nearer
        new = np.zeros((len(active), k), bool)
        new[np.arange(len(active))[:, None], met] = True
        row, number = np.nonzero(new & (exact[active] == far))
        apart = own[row] - centroids[number]
        exact[active[row], number] = np.einsum("ij,ij->i", apart, apart)
        frontier = np.minimum(down, up)
        best = exact[active]
        going = (np.einsum("ij,ij->i", frontier, frontier) <= best.min(axis=1)) & (best == far).any(axis=1)
        active, below, above = active[going], below[going], above[going]
        if not len(active):
            break
    return exact.argmin(axis=1), exact.min(axis=1)


def whole_vectors(rows: DataFrame, width: int, scale: int) -> DataFrame:
    """Vectors with ``width`` finite components as whole numbers floor(scale * x): vec_id, vector (64-bit numbers).

    Null vectors, vectors of another length and those with null or non-finite components are left
    out.  Repeated rows and rows without an id stay.  A component beyond LARGEST is an error,
    because its distances would not fit into the result.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            kept = np.flatnonzero(lists.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == width)
            values = lists.take(pa.array(kept)).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)  # a null becomes NaN
            finite = np.isfinite(values).all(axis=1)
            whole = np.floor(scale * values[finite])
            if (np.abs(whole) > LARGEST).any():
                raise ValueError(f"a component of an embedding exceeds {LARGEST} / {scale}")
            packed = [x.tobytes() for x in whole.astype("<i8")]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(kept[finite])), pa.array(packed, pa.binary())], ["vec_id", "vector"])

    return rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(convert, "vec_id long, vector binary")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(-1, width)


def _sums(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task, each non-empty cluster's sum in every dimension; the last column counts its vectors."""
    k, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, width + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(1), width)
            np.add.at(sums, nearest_centroids(vectors, centroids)[0], np.pad(vectors, ((0, 0), (0, 1)), constant_values=1))
        clusters = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(clusters, width + 1)), pa.array(np.tile(np.arange(width + 1), len(clusters))), pa.array(sums[clusters].ravel())],
                                         ["cluster", "dimension", "total"])

    return add


def fit_centroids(vectors: DataFrame, k: int, rounds: int, width: int, seed: str) -> np.ndarray:
    """Centroids after ``rounds`` of assigning all vectors and moving every non-empty centroid to floor(sum / count).

    They start as the ``k`` vectors (all, if fewer) with the smallest SHA-256 of ``seed:vec_id``.
    An empty table gives none.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.frombuffer(b"".join(r["vector"] for r in first), "<i8").reshape(-1, width)
    for _ in range(rounds if len(centroids) else 0):
        parts = vectors.mapInArrow(_sums(centroids), "cluster long, dimension long, total long")
        sums = np.zeros((len(centroids), width + 1), np.int64)
        for r in parts.groupBy("cluster", "dimension").agg(F.sum("total").alias("total")).collect():  # k * (width + 1) rows at most
            sums[r["cluster"], r["dimension"]] = r["total"]
        filled = sums[:, -1:] > 0
        centroids = np.where(filled, sums[:, :-1] // np.maximum(sums[:, -1:], 1), centroids)
    return centroids


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """The nearest centroid of every vector: vec_id, cluster, distance (squared)."""
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest_centroids(_matrix(batch.column(1), centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(nearest, "vec_id long, cluster int, distance long")
