"""Search a stated set of query vectors against all rows, shard by shard.

The rows are dealt into shards of a bounded size.  A task first reads the rows of a shard and builds
its index, then the queries stream past it, and only the few best rows for each of them meet again.
How a shard is indexed and searched is up to the function that it is given.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 32768

#: (query vectors, per query the positions of its own rows) -> per query, positions and scores
Search = Callable[[np.ndarray, list[np.ndarray]], list[tuple[np.ndarray, np.ndarray]]]
#: Shard vectors -> their search
Index = Callable[[np.ndarray], Search]


def usable_vectors(rows: DataFrame, nonzero: bool = False) -> DataFrame:
    """Rows with an id and a vector of finite components, as doubles; rows repeated in full stand once.

    Vectors that are null or empty, or hold null, NaN or infinite components, are left out, and
    with ``nonzero`` also those of zeros only.
    """
    vector = F.col("embedding").cast("array<double>")
    fit = F.size(vector) > 0
    fit &= F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    if nonzero:
        fit &= F.exists(vector, lambda x: x != 0)
    return rows.filter(F.col("vec_id").isNotNull() & F.coalesce(fit, F.lit(False))).select("vec_id", vector.alias("vector")).distinct()


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class _Shard:
    """The rows of a shard, indexed when the first query asks."""

    def __init__(self, index: Index, k: int):
        self.index, self.k, self.parts, self.search = index, k, [], None

    def best(self, queries: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Query ids, row ids and scores of the ``k`` best rows for each query."""
        if not self.parts:
            return []
        if self.search is None:
            self.ids = np.concatenate([ids for ids, _ in self.parts])
            self.search = self.index(np.concatenate([vectors for _, vectors in self.parts]))
            self.parts = [()]
        own, found = queries.column("vec_id").to_numpy(), []
        bounds = [np.arange(*x) for x in zip(np.searchsorted(self.ids, own), np.searchsorted(self.ids, own, "right"), strict=True)]
        for query, (at, score) in zip(own, self.search(_matrix(queries.column("vector")), bounds), strict=True):
            top = np.lexsort((self.ids[at], -score))
            # ids on several vectors may repeat, so keep the first k different ones
            _, first = np.unique(self.ids[at[top]], return_index=True)
            top = top[np.sort(first)[:self.k]]
            found.append((np.full(len(top), query), self.ids[at[top]], score[top]))
        return found


def nearest(vectors: DataFrame, every: int, k: int, index: Index, score_type: str, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` best rows for each row whose id is divisible by ``every``: query_id, rank, vec_id, score.

    Rows with the query's own id are not its candidates; ties go to the smaller id; vectors of
    another length than the query's are never compared with it.  An id that stands on several
    vectors is one query and one candidate, with its best score.
    """
    spark, size, asks = vectors.sparkSession, F.size("vector"), F.col("vec_id") % every == 0
    sizes = vectors.groupBy(size.alias("size")).agg(F.count("*").alias("rows")).collect()  # a row per vector length
    if not sizes:
        return spark.createDataFrame([], f"query_id long, rank int, vec_id long, score {score_type}")
    # with fewer shards than cores, each is searched by several tasks, which share the queries
    shards = {row["size"]: 1 + row["rows"] // shard_rows for row in sizes}
    lanes = -(-spark.sparkContext.defaultParallelism // sum(shards.values()))
    firsts = dict(zip(shards, np.cumsum([0, *shards.values()]).tolist(), strict=False))
    many, first = (F.create_map(*(F.lit(x) for pair in values.items() for x in pair))[size] for values in (shards, firsts))
    lane = F.sequence(F.lit(0), F.lit(lanes - 1))
    rows = vectors.select((first + F.pmod(F.xxhash64("vec_id"), many)).alias("shard"), F.explode(lane).alias("lane"), F.lit(False).alias("asks"), "vec_id", "vector")
    asked = vectors.filter(asks).select(F.explode(F.sequence(first, first + many - 1)).alias("shard"), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(lanes)).cast("int").alias("lane"),
                                        F.lit(True).alias("asks"), "vec_id", "vector")
    kind = pa.int64() if score_type == "long" else pa.float64()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, shard = None, _Shard(index, k)
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)], axis=1)
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist()] if len(keys) else []
            found = []
            for start, end in zip(starts, [*starts[1:], len(keys)], strict=True):
                part = batch.slice(start, end - start)
                if place != tuple(keys[start, :2]):
                    place, shard = tuple(keys[start, :2]), _Shard(index, k)
                if keys[start, 2]:
                    found += shard.best(part)
                else:
                    shard.parts.append((part.column("vec_id").to_numpy(), _matrix(part.column("vector"))))
            columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], kind)], ["query_id", "vec_id", "score"])

    together = rows.unionByName(asked).repartitionById(sum(shards.values()) * lanes, (F.col("shard") * lanes + F.col("lane")).cast("int"))
    met = together.sortWithinPartitions("shard", "lane", "asks", "vec_id").mapInArrow(meet, f"query_id long, vec_id long, score {score_type}")
    met = met.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def everything(vectors: np.ndarray) -> Search:
    """Compare all pairs; the plain method that the indexes are measured against."""
    def search(queries: np.ndarray, own: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
        return [(np.delete(np.arange(len(vectors)), mine), np.delete(vectors @ query, mine)) for query, mine in zip(queries, own, strict=True)]

    return search


def recall(found: pd.DataFrame, truth: pd.DataFrame) -> float:
    """Share of the true (query, row) pairs that were found."""
    pairs = truth[["query_id", "vec_id"]]
    return len(pairs.merge(found[["query_id", "vec_id"]])) / max(1, len(pairs))
