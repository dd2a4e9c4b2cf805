"""Join helpers: null-safe key joins, joins in even shares and membership flags."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (grouping semantics), keeping one copy of the keys.

    With no keys the right side must be a scalar table (one row, or a few
    rows bounded by parameters); it is attached with a broadcast join whose
    size is bounded by construction.
    """
    keys = list(keys)
    if not keys:
        return left.join(F.broadcast(right), how=how)
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys])
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    if how in ("right", "full", "outer", "full_outer"):
        out = out.select(*[F.coalesce(F.col(k), F.col(f"__r_{k}")).alias(k) for k in keys],
                         *[c for c in out.columns if c not in keys and not c.startswith("__r_")])
        return out
    return out.drop(*[f"__r_{k}" for k in keys])


def mark(left: DataFrame, keys_df: DataFrame, on: list[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: whether the row's key occurs in ``keys_df`` (left join to distinct keys)."""
    marks = keys_df.select(*on).distinct().withColumn(flag, F.lit(True))
    return left.join(marks, on, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def join_evenly(left: DataFrame, right: DataFrame, keys: list[str], spread: str, rows: int, tasks: int) -> DataFrame:
    """Inner join on ``keys`` in at least ``tasks`` tasks, where a key with more than ``rows`` rows of ``left`` takes several.

    The rows of such a key are dealt out by the column ``spread``, and its rows of ``right`` are copied
    to each share.  For joins that make many or wide rows of narrow ones, whose tasks can't be sized by
    the bytes that they read.
    """
    # at most one key for every ``rows`` rows
    large = F.broadcast(left.groupBy(*keys).agg(F.ceil(F.count("*") / rows).alias("__shares")).where("__shares > 1"))
    shares = F.coalesce("__shares", F.lit(1).cast("long"))
    dealt = left.join(large, keys, "left").withColumn("__share", F.pmod(F.xxhash64(spread), shares)).drop("__shares")
    copies = right.join(large, keys, "left").withColumn("__share", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1))).drop("__shares")
    # a merge join, as a broadcast of a small ``left`` would undo its shares
    return dealt.repartition(tasks, *keys, "__share").join(copies.hint("merge"), [*keys, "__share"]).drop("__share")
