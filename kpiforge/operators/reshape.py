"""Reshaping helpers: top-k with ranks, shares, unpivot and step-to-step conversions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.operators.joins import join_keys


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps
    its own best k, then k x partitions rows are merged), so the rank window
    afterwards only ever sees k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int, rank_col: str = "rank",
                    slices: int = 64) -> DataFrame:
    """Top ``k`` rows per group, ranked 1..k, without a whole group in one task.

    Rows are first spread over ``slices`` hash slices of each group and every
    slice keeps its own best ``k``; the final rank then sees at most
    ``k * slices`` rows per group, however large the group.  ``order`` should
    be total (end with a unique column) for a deterministic result.
    """
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(slices))
    w_slice = Window.partitionBy(group, "__slice").orderBy(*order)
    best = (df.withColumn("__slice", spread).withColumn("__r", F.row_number().over(w_slice))
            .where(F.col("__r") <= k).drop("__slice", "__r"))
    w = Window.partitionBy(group).orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def with_share(df: DataFrame, value: str, out: str, by: list[str] | tuple = (), digits: int | None = 2) -> DataFrame:
    """Add 100 * value / total of its ``by`` group (grand total without ``by``).

    The totals are aggregated separately and joined back, so no window ever
    holds a whole group of rows.
    """
    by = list(by)
    totals = df.groupBy(*by).agg(F.sum(value).alias("__total"))
    joined = join_keys(df, totals, by)
    share = F.try_divide(F.col(value).cast("double") * 100.0, F.col("__total").cast("double"))
    if digits is not None:
        share = F.round(share, digits)
    return joined.withColumn(out, share).drop("__total")


def unpivot_columns(df: DataFrame, ids: list[str], columns: list[str], name_col: str, value_col: str,
                    cast: str | None = "string") -> DataFrame:
    """Turn ``columns`` into (name, value) rows, keeping ``ids``."""
    items = [F.struct(F.lit(c).alias("n"), (F.col(c).cast(cast) if cast else F.col(c)).alias("v")) for c in columns]
    return df.select(*ids, F.explode(F.array(*items)).alias("__kv")).select(
        *ids, F.col("__kv.n").alias(name_col), F.col("__kv.v").alias(value_col))


def step_conversions(df: DataFrame, by: list[str] | tuple = (), users: str = "users", step_no: str = "step_no",
                     first_prev_pct: float = 100.0) -> DataFrame:
    """Funnel percentages over aggregated step rows (one row per group and step).

    pct_of_previous = 100 * users / previous step's users and pct_of_first =
    100 * users / first step's users, 2 places, 0 on a zero denominator; the
    first step's pct_of_previous is ``first_prev_pct``.
    """
    by = list(by)
    w = Window.partitionBy(*by).orderBy(step_no)
    prev = F.lag(users).over(w)
    first = F.first(users).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ratio = (lambda num, den: F.coalesce(F.round(F.try_divide(num.cast("double") * 100.0, den.cast("double")), 2),
                                         F.lit(0.0)))
    return (df.withColumn("pct_of_previous", F.when(prev.isNull(), F.lit(first_prev_pct))
                          .otherwise(ratio(F.col(users), prev)))
            .withColumn("pct_of_first", ratio(F.col(users), first)))
