"""Clusters against a plain assignment of every vector to every centroid."""

import hashlib

import numpy as np
import pytest

from kpiforge.llm.centroids import assign, fit_centroids, nearest_centroids, whole_vectors


def plain(vectors, centroids):
    distances = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
    return distances.argmin(1), distances.min(1)


@pytest.mark.parametrize("spread, k, width", [(3, 40, 5), (200, 17, 64), (1, 60, 2), (10**6, 1, 3)])
def test_walk_finds_the_nearest(spread, k, width):
    random = np.random.default_rng(k)
    vectors, centroids = random.integers(-spread, spread, (3000, width)), random.integers(-spread, spread, (k, width))
    for found, true in zip(nearest_centroids(vectors, centroids), plain(vectors, centroids), strict=True):
        assert (found == true).all()


def test_clusters_equal_plain_rounds(spark):
    random = np.random.default_rng(5)
    rows = [(i, (random.normal(size=4) + i % 3 * 4).tolist(), 0) for i in range(300)]
    rows += [rows[4], rows[4], (None, rows[8][1], 1), (400, None, 1), (401, [1.0, None, 2.0, 3.0], 1), (402, [float("inf")] * 4, 1), (403, [1.0], 1), (404, [], 1)]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int"), 4, 256)
    kept = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v, _ in rows[:303]]
    order = sorted((x for x in kept if x[0] is not None), key=lambda x: hashlib.sha256(f"2:{x[0]}".encode()).hexdigest())
    centroids, data = np.array([v for _, v in order[:9]]), np.array([v for _, v in kept])
    for _ in range(4):
        numbers, _ = plain(data, centroids)
        centroids = np.array([data[numbers == c].sum(0) // (numbers == c).sum() if (numbers == c).any() else centroids[c] for c in range(9)])
    fitted = fit_centroids(vectors, 9, 4, 4, "2")
    assert (fitted == centroids).all()
    found = sorted(((r.vec_id, r.cluster, r.distance) for r in assign(vectors, fitted).collect()), key=str)
    assert found == sorted(((i, int(c), int(d)) for (i, _), c, d in zip(kept, *plain(data, centroids), strict=True)), key=str)


def test_few_and_no_vectors(spark):
    vectors = whole_vectors(spark.createDataFrame([(1, [0.5, 0.5]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>"), 2, 256)
    assert len(fit_centroids(vectors, 5, 2, 2, "2")) == 2
    none = fit_centroids(vectors.limit(0), 5, 2, 2, "2")
    assert none.shape == (0, 2) and assign(vectors.limit(0), none).count() == 0
