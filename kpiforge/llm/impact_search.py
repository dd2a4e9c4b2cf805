"""Exact top-k search by inner product over an impact-ordered index.

The components are whole numbers.  For each component the index keeps posting segments: the rows
whose value falls into one narrow range.  A query visits the segments of all components by
descending impact, that is the most that the range can add to its score, and adds that bound to
the rows of the segment.  It stops when no row outside a short list can still reach the k-th
best exact score found so far; the rows of the list are then scored exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.vector_shards import Index, Search, nearest, usable_vectors

LEVELS = 16
#: A search tests whether it may stop after each such share of the segments, and stops once this share of the rows is left.
TEST_EVERY, SHORT_LIST = 1 / 16, 0.1


def top_by_inner_product(rows: DataFrame, k: int = 5, every: int = 50, scale: int = 256) -> DataFrame:
    """The k rows with the largest whole-number inner product for each row whose id is divisible by ``every``.

    Components are compared as floor(scale * x).  See ``vector_shards`` for vectors that take no
    part, repeated ids and ties; an empty table gives no rows; other columns are ignored.
    """
    whole = usable_vectors(rows).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    return nearest(whole, every, k, search_by_impact(k), "long")


def search_by_impact(k: int) -> Index:
    """An index (see ``vector_shards``) for the k largest inner products of whole numbers."""
    def index(vectors: np.ndarray) -> Search:
        rows, width = vectors.shape
        order = np.argsort(vectors.T, axis=1)
        cuts = np.unique(np.linspace(0, rows, LEVELS + 1).astype(int))
        postings = [order[d, a:b] for d in range(width) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        ordered = np.take_along_axis(vectors.T, order, axis=1)
        lows, highs = ordered[:, cuts[:-1]], ordered[:, cuts[1:] - 1]

        def search(queries: np.ndarray, own: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
            found = []
            for query, mine in zip(queries, own, strict=True):
                impacts = np.maximum(query[:, None] * lows, query[:, None] * highs).ravel().astype(np.int64)
                members = _possible_members(vectors, query, postings, impacts, mine, k)
                found.append((members, vectors[members] @ query))
            return found

        return search

    return index


def _possible_members(vectors: np.ndarray, query: np.ndarray, postings: list[np.ndarray], impacts: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Rows that may be among the k best: no other row's bound reaches the k-th best exact score."""
    rows, width = vectors.shape
    visits = np.argsort(-impacts)
    step = max(1, int(len(visits) * TEST_EVERY))
    sums, seen = np.zeros(rows, np.int64), np.zeros(rows, np.int32)  # impacts so far, and the number of components they are from
    for start in range(0, len(visits), step):
        for segment, impact in zip(visits[start:start + step].tolist(), impacts[visits[start:start + step]].tolist(), strict=True):
            sums[postings[segment]] += impact
            seen[postings[segment]] += 1
        if 3 * start < len(visits):
            continue
        following = impacts[visits[start + step]] if start + step < len(visits) else 0
        bound = sums + (width - seen) * following
        bound[own] = -(1 << 62)  # below any other, and its negative is still a number
        if rows - len(own) <= k:
            break
        best = np.argpartition(-bound, min(4 * k, rows - 1))[:4 * k]
        best = best[~np.isin(best, own)]
        if len(best) < k:
            continue
        proven = np.partition(vectors[best] @ query, -k)[-k]
        members = np.flatnonzero(bound >= proven)
        if len(members) <= max(4 * k, SHORT_LIST * rows):
            return members[~np.isin(members, own)]
    return np.setdiff1d(np.arange(rows), own) if rows - len(own) <= k else members[~np.isin(members, own)]
