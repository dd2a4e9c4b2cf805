"""Distribution summaries and outlier handling: histograms, box plots, IQR masks, approximate quantiles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.operators.joins import join_keys
from kpiforge.operators.ranking import quantile_columns

IQR_K = 1.5


def _values(df: DataFrame, col: str, by: list[str]) -> DataFrame:
    v = F.col(col).cast("double")
    return df.select(*by, F.nanvl(v, F.lit(None).cast("double")).alias("_x")).where(F.col("_x").isNotNull())


def histogram(df: DataFrame, col: str, bins: int = 50, by: list[str] | tuple = ()) -> DataFrame:
    """Equal-width bins from min to max per group; bin i holds lo <= x < hi, the last also holds max.

    Every bin appears, empty ones with 0 rows; a group whose values are all
    equal gets a single bin.  Rows: by + [bin, lo, hi, rows].
    """
    by = list(by)
    vals = _values(df, col, by)
    rng = vals.groupBy(*by).agg(F.min("_x").alias("_min"), F.max("_x").alias("_max"))
    j = join_keys(vals, rng, by)
    span = F.col("_max") - F.col("_min")
    b = F.when(span == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("_x") - F.col("_min")) / span * bins) + 1, F.lit(bins))).cast("int")
    counts = j.groupBy(*by, b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    spine = rng.select(*by, "_min", "_max", F.explode(F.sequence(
        F.lit(1), F.when(F.col("_max") == F.col("_min"), F.lit(1)).otherwise(F.lit(bins)))).alias("bin"))
    width = (F.col("_max") - F.col("_min")) / F.lit(float(bins))
    out = join_keys(spine, counts, by + ["bin"], "left")
    single = F.col("_max") == F.col("_min")
    lo = F.when(single, F.col("_min")).otherwise(F.col("_min") + (F.col("bin") - 1) * width)
    hi = F.when(single | (F.col("bin") == bins), F.col("_max")).otherwise(F.col("_min") + F.col("bin") * width)
    return out.select(*by, F.col("bin").cast("int").alias("bin"), lo.alias("lo"), hi.alias("hi"),
                      F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def box_summary(df: DataFrame, col: str, by: list[str] | tuple = (), k: float = IQR_K) -> DataFrame:
    """Quartiles, IQR, whiskers at the furthest values within k IQR of the box, outlier count and n."""
    by = list(by)
    vals = _values(df, col, by)
    q = quantile_columns(vals, "_x", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by)
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = join_keys(vals, q.select(*by, "q1", "q3", "iqr"), by)
    low_f, high_f = F.col("q1") - k * F.col("iqr"), F.col("q3") + k * F.col("iqr")
    w = j.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                           F.min(F.when(F.col("_x") >= low_f, F.col("_x"))).alias("whisker_low"),
                           F.max(F.when(F.col("_x") <= high_f, F.col("_x"))).alias("whisker_high"),
                           F.count_if((F.col("_x") < low_f) | (F.col("_x") > high_f)).alias("outliers"))
    out = join_keys(q, w, by)
    return out.select(*by, "n", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "outliers")


def mask_iqr(df: DataFrame, col: str, by: list[str] | tuple = (), k: float = IQR_K) -> DataFrame:
    """Replace values outside the inclusive fences [Q1 - k IQR, Q3 + k IQR] of their group by NULL."""
    by = list(by)
    q = quantile_columns(_values(df, col, by), "_x", {"_q1": 0.25, "_q3": 0.75}, by)
    iqr = F.col("_q3") - F.col("_q1")
    fences = q.select(*by, (F.col("_q1") - k * iqr).alias("_lo"), (F.col("_q3") + k * iqr).alias("_hi"))
    j = join_keys(df, fences, by, "left")
    x = F.col(col)
    return j.withColumn(col, F.when(x.between(F.col("_lo"), F.col("_hi")), x)).drop("_lo", "_hi")


def approx_quantiles(df: DataFrame, col: str, by: list[str] | tuple = (),
                     probs=(0.01, 0.25, 0.5, 0.75, 0.99), eps: float = 0.001) -> DataFrame:
    """Greenwald-Khanna sketch quantiles per group whose rank error is at most ``eps`` * n.

    ``percentile_approx`` with accuracy A has relative rank error 1/A, so A
    is chosen as 1/eps with a factor of two to spare; sketches merge
    map-side, so a hot group costs one small buffer per task.
    """
    by = list(by)
    accuracy = int(math.ceil(2.0 / eps))
    vals = _values(df, col, by)
    q = vals.groupBy(*by).agg(F.percentile_approx("_x", list(probs), accuracy).alias("_q"))
    return q.select(*by, F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                                                F.col("_q").alias("value"))).alias("r")).select(
        *by, F.col("r.p").alias("p"), F.col("r.value").cast("double").alias("value"))


def group_label(by: list[str]) -> Column:
    """Text label of a group key (NULL without grouping)."""
    if not by:
        return F.lit(None).cast("string")
    if len(by) == 1:
        return F.col(by[0]).cast("string")
    return F.to_json(F.array(*[F.col(b).cast("string") for b in by]))
