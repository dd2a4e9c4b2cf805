"""Approximate nearest neighbours by counting collisions in sorted projections.

Every vector is projected onto a number of random directions, and each projection is kept as a
sorted array.  A query opens a window around its own place in every array and widens all of them
step by step (virtual rehashing: no table is built anew for a wider bucket).  The vectors that lie
in most windows have collided often enough to be verified with their exact inner product.

How many must be verified depends on the data.  Each index measures it: it searches for some of its
own vectors, compares with brute force, and verifies as many as the wanted recall needs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from kpiforge.llm.vector_shards import Index, Search, everything, nearest, usable_vectors

PROJECTIONS = 128
#: First half-width of the windows and its growth per step, in units of the projections' spread.
FIRST_WIDTH, GROWTH = 1.6, 1.25
#: A vector is verified only if at least this share of its projections collides.
COLLISIONS = 0.6
#: Shares of the vectors that may be verified; the first with enough recall over so many sampled searches is taken.
SHARES, SAMPLED = (0.01, 0.02, 0.04, 0.08, 0.16, 0.32, 0.64, 1.0), 32
#: Vectors of one index differ in length by this factor at most, but for the shortest ones.
BAND, BANDS = 1.15, 10


def nearest_by_collisions(rows: DataFrame, k: int = 20, every: int = 20, recall: float = 0.95) -> DataFrame:
    """The k nearest rows found, by inner product, for each row whose id is divisible by ``every``.

    Scores are exact; a few true neighbours may be missing, so that about ``recall`` of them are
    found.  With a recall of 1 all rows are compared.  See ``vector_shards`` for vectors that take
    no part, repeated ids and ties; an empty table gives no rows; other columns are ignored.
    """
    return nearest(usable_vectors(rows, nonzero=True), every, k, search_by_collisions(k, recall) if recall < 1 else everything, "double")


class _Band(NamedTuple):
    """Sorted projections of vectors of similar length: their positions, per direction the values and whose they are, the spread, and the greatest length."""

    rows: np.ndarray
    values: np.ndarray
    order: np.ndarray
    spread: float
    longest: float


def _index(vectors: np.ndarray, directions: np.ndarray) -> list[_Band]:
    lengths = np.linalg.norm(vectors, axis=1)
    band = np.minimum(np.log(lengths.max() / lengths) / np.log(BAND), BANDS - 1).astype(int)
    bands = []
    for number in np.unique(band):
        rows = np.flatnonzero(band == number)
        longest = lengths[rows].max()
        # with one more component all rows are equally long, and the nearest row has the largest inner product
        level = np.column_stack([vectors[rows], np.sqrt(np.maximum(longest ** 2 - lengths[rows] ** 2, 0))])
        projected = (level @ directions).astype(np.float32).T.copy()
        order = np.argsort(projected, axis=1).astype(np.int32)
        bands.append(_Band(rows, np.take_along_axis(projected, order, axis=1), order, float(projected.std()) or 1.0, longest))
    return bands


def _collided(band: _Band, centre: np.ndarray, enough: int) -> np.ndarray:
    """Positions of at least ``enough`` vectors of a band: those in most windows around the centre."""
    rows = len(band.rows)
    if enough >= rows:
        return band.rows
    half, needed = FIRST_WIDTH * band.spread, int(COLLISIONS * PROJECTIONS)
    while True:
        low = [np.searchsorted(a, c - half) for a, c in zip(band.values, centre, strict=True)]
        high = [np.searchsorted(a, c + half, "right") for a, c in zip(band.values, centre, strict=True)]
        outside = np.concatenate([part for p, (a, b) in enumerate(zip(low, high, strict=True)) for part in (band.order[p, :a], band.order[p, b:])])
        counts = PROJECTIONS - np.bincount(outside, minlength=rows)
        reached = np.cumsum(np.bincount(counts, minlength=PROJECTIONS + 1)[::-1])[::-1]
        if reached[needed] >= enough:
            # the windows may let in far more than enough: ask for more collisions while enough remain
            return band.rows[counts >= np.searchsorted(-reached, -enough, "right") - 1]
        half *= GROWTH


def _candidates(bands: list[_Band], direction: np.ndarray, share: float, least: int) -> np.ndarray:
    """Positions to verify for a query, given its unit vector's place in each projection."""
    return np.concatenate([_collided(band, (direction * band.longest).astype(np.float32), max(least, int(share * len(band.rows)))) for band in bands])


def _share_for(recall: float, vectors: np.ndarray, bands: list[_Band], directions: np.ndarray, k: int) -> float:
    """The smallest share of vectors to verify that finds ``recall`` of the true neighbours of sampled vectors."""
    sample = np.unique(np.linspace(0, len(vectors) - 1, SAMPLED).astype(int))
    scores = vectors[sample] @ vectors.T
    scores[np.arange(len(sample)), sample] = -np.inf
    k = min(k, len(vectors) - 1)
    true = np.argpartition(-scores, max(0, k - 1), axis=1)[:, :k]
    places = vectors[sample] @ directions[:-1] / np.linalg.norm(vectors[sample], axis=1, keepdims=True)
    for share in SHARES[:-1]:
        found = sum(np.isin(t, _candidates(bands, place, share, 2 * k)).sum() for t, place in zip(true, places, strict=True))
        if found >= recall * true.size:
            return share
    return SHARES[-1]


def search_by_collisions(k: int, recall: float = 0.95) -> Index:
    """An index (see ``vector_shards``) whose searches verify only vectors with enough collisions."""
    def index(vectors: np.ndarray) -> Search:
        width = vectors.shape[1] + 1
        random = np.random.default_rng(width)
        directions = np.hstack([np.linalg.qr(random.normal(size=(width, width)))[0] for _ in range(-(-PROJECTIONS // width))])[:, :PROJECTIONS]
        bands = _index(vectors, directions)
        share = _share_for(recall, vectors, bands, directions, k)

        def search(queries: np.ndarray, own: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
            places = queries @ directions[:-1] / np.linalg.norm(queries, axis=1, keepdims=True)
            found = []
            for query, place, mine in zip(queries, places, own, strict=True):
                collided = np.setdiff1d(_candidates(bands, place, share, 2 * k + len(mine)), mine, assume_unique=True)
                found.append((collided, vectors[collided] @ query))
            return found

        return search

    return index
