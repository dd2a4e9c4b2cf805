"""Exact order statistics without putting a group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer and an unpartitioned ``rank()`` sorts a whole column in
one task.  Here values are first counted per (group, value) and dealt into
ordered buckets by their magnitude and by their place between the group's
smallest and largest value, so that both far-flung values and neighbouring
ones spread out.  Running counts are taken inside each bucket, and per-bucket
offsets (a table of groups x buckets rows) are added back.  The bucket of a
value rests on nothing but the value and the two ends, so the plan is the same
at every size and stays lazy.  From the resulting exact "rows before
this value" column we read linear and discrete quantiles and average ranks
(midranks).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.operators.joins import join_keys

#: Buckets for each doubling of the value: more of them make smaller window tasks.
BUCKETS_PER_DOUBLING = 64
#: Buckets of equal width between the smallest and the largest value of a group.
EQUAL_BUCKETS = 1024


def _value_filter(c):
    return c.isNotNull() & ~F.isnan(c)


def count_values(df: DataFrame, value: str, by: list[str] | tuple = (), weights: dict | None = None) -> DataFrame:
    """Rows per (by, value) as ``_cnt``; NULL and NaN values are ignored.

    ``weights`` maps extra output names to boolean Columns; each becomes a
    conditional count per value (used for two-sample rank statistics).
    """
    by = list(by)
    v = F.col(value).cast("double") if dict(df.dtypes)[value] in ("float", "double") else F.col(value)
    base = df.select(*by, v.alias("_v"), *[cond.alias(name) for name, cond in (weights or {}).items()])
    base = base.where(_value_filter(F.col("_v")) if dict(base.dtypes)["_v"] in ("float", "double")
                      else F.col("_v").isNotNull())
    aggs = [F.count(F.lit(1)).alias("_cnt")] + [F.count_if(F.col(n)).alias(n) for n in (weights or {})]
    return base.groupBy(*by, "_v").agg(*aggs)


def _bucket_of(value: Column, low: Column, high: Column, per_doubling: int) -> Column:
    """A whole number that never falls when ``value`` rises, as the sum of two such numbers."""
    v, low, high = value.cast("double"), low.cast("double"), high.cast("double")
    # logarithms of doubles lie between -1075 and 1024, so this keeps both signs apart from 0
    size = F.floor(F.log2(F.least(F.abs(v), F.lit(1.7e308))) * per_doubling) + 1100 * per_doubling
    magnitude = F.when(v > 0, size).when(v < 0, -size).otherwise(0)
    # halves keep the width of the widest range finite; a range with an infinite end has no equal parts
    place = F.floor(F.try_divide(v / 2 - low / 2, high / 2 - low / 2) * EQUAL_BUCKETS)
    equal = F.when((F.abs(low) < float("inf")) & (F.abs(high) < float("inf")), place)
    return (magnitude * (EQUAL_BUCKETS + 1) + F.coalesce(equal, F.lit(0))).cast("long")


def rank_counts(counts: DataFrame, by: list[str] | tuple = (), buckets: int = BUCKETS_PER_DOUBLING):
    """Attach ``_before`` (rows with a smaller value in the group).

    ``counts`` has columns ``by + ['_v', '_cnt', ...]`` with one row per
    (group, value) of a numeric ``_v``.  Returns ``(ranked, bucket_table,
    group_sizes)``; the bucket table has ``by + ['_b', '_bt', '_boff']`` and
    the group sizes ``by + ['_n']``.
    """
    by = list(by)
    ends = counts.groupBy(*by).agg(F.min("_v").alias("_low"), F.max("_v").alias("_high"))
    with_b = join_keys(counts, ends, by).withColumn("_b", _bucket_of(F.col("_v"), F.col("_low"), F.col("_high"), buckets)).drop("_low", "_high")
    bucket_tot = with_b.groupBy(*by, "_b").agg(F.sum("_cnt").alias("_bt"))
    w_b = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    bucket_tab = bucket_tot.withColumn("_boff", F.coalesce(F.sum("_bt").over(w_b), F.lit(0)).cast("long"))
    w_v = Window.partitionBy(*by, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    within = with_b.withColumn("_within", F.coalesce(F.sum("_cnt").over(w_v), F.lit(0)))
    ranked = join_keys(within, bucket_tab.select(*by, "_b", "_boff"), by + ["_b"]).withColumn(
        "_before", (F.col("_boff") + F.col("_within")).cast("long")).drop("_boff", "_within")
    return ranked, bucket_tab, bucket_tot.groupBy(*by).agg(F.sum("_bt").alias("_n"))


def _values_at(ranked: DataFrame, bucket_tab: DataFrame, targets: DataFrame, by: list[str]) -> DataFrame:
    """For target rows (by, _pos, ...) return the value at 0-based position ``_pos`` as ``_val``."""
    tb = join_keys(targets, bucket_tab.select(*by, "_b", "_bt", "_boff"), by)
    tb = tb.where((F.col("_pos") >= F.col("_boff")) & (F.col("_pos") < F.col("_boff") + F.col("_bt"))).drop(
        "_bt", "_boff")
    hit = join_keys(tb, ranked.select(*by, "_b", "_v", "_cnt", "_before"), by + ["_b"])
    hit = hit.where((F.col("_pos") >= F.col("_before")) & (F.col("_pos") < F.col("_before") + F.col("_cnt")))
    return hit.drop("_b", "_cnt", "_before").withColumnRenamed("_v", "_val")


def quantiles(df: DataFrame, value: str, probs: list[float], by: list[str] | tuple = (),
              method: str = "linear", buckets: int = BUCKETS_PER_DOUBLING) -> DataFrame:
    """Exact quantiles per group: one row per (by, p) with columns ``by + ['p', 'value']``.

    ``linear`` interpolates between the order statistics around position
    (n-1)p, as Spark's ``percentile`` and pandas do; ``discrete`` returns the
    smallest value whose cumulative share of non-null rows reaches p, as SQL's
    ``percentile_disc``.  NULL and NaN values are ignored; groups with no
    values give no rows.
    """
    by = list(by)
    ranked, bucket_tab, groups = rank_counts(count_values(df, value, by), by, buckets)
    plist = F.array(*[F.lit(float(p)) for p in probs])
    tg = groups.select(*by, "_n", F.explode(plist).alias("p"))
    if method == "linear":
        h = (F.col("_n") - 1).cast("double") * F.col("p")
        tg = tg.withColumn("_h", h)
        tg = tg.select(*by, "p", "_h", F.explode(F.array(
            F.struct(F.lit("lo").alias("k"), F.floor("_h").cast("long").alias("pos")),
            F.struct(F.lit("hi").alias("k"), F.ceil("_h").cast("long").alias("pos")))).alias("_t"))
        tg = tg.select(*by, "p", "_h", F.col("_t.k").alias("_k"), F.col("_t.pos").alias("_pos"))
        vals = _values_at(ranked, bucket_tab, tg, by)
        out = vals.groupBy(*by, "p").agg(
            F.max("_h").alias("_h"),
            F.max(F.when(F.col("_k") == "lo", F.col("_val"))).cast("double").alias("_lo"),
            F.max(F.when(F.col("_k") == "hi", F.col("_val"))).cast("double").alias("_hi"))
        frac = F.col("_h") - F.floor("_h")
        return out.select(*by, "p", (F.col("_lo") + frac * (F.col("_hi") - F.col("_lo"))).alias("value"))
    if method == "discrete":
        pos = F.greatest(F.ceil(F.col("_n").cast("double") * F.col("p")) - 1, F.lit(0)).cast("long")
        tg = tg.select(*by, "p", pos.alias("_pos"))
        vals = _values_at(ranked, bucket_tab, tg, by)
        return vals.select(*by, "p", F.col("_val").alias("value"))
    raise ValueError(f"unknown method {method!r}")


def quantile_columns(df: DataFrame, value: str, probs: dict[str, float], by: list[str] | tuple = (),
                     method: str = "linear") -> DataFrame:
    """Quantiles as one row per group with one named column per probability."""
    by = list(by)
    long = quantiles(df, value, list(probs.values()), by, method)
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("value"))).alias(name) for name, p in probs.items()]
    return long.groupBy(*by).agg(*aggs)


def midranks(counts: DataFrame, by: list[str] | tuple = (), buckets: int = BUCKETS_PER_DOUBLING) -> DataFrame:
    """Average 1-based rank of each distinct value (ties share the mean of their ranks) as ``_rank``."""
    ranked, _, _ = rank_counts(counts, by, buckets)
    return ranked.withColumn("_rank", F.col("_before").cast("double") + (F.col("_cnt").cast("double") + 1.0) / 2.0)
