"""Statistical tests as distributed aggregations.

Each test reduces unit-level rows to per-arm sufficient statistics with one
grouped aggregation and returns one row per ``by`` group, so only the result
row ever reaches the tail-probability helpers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.distributions import normal_sf, student_t_sf
from kpiforge.operators.joins import join_keys
from kpiforge.operators.ranking import count_values, midranks


def proportion_ztest(df: DataFrame, arm: str, flag: str, control: str = "A", treatment: str = "B",
                     by: list[str] | tuple = (), alpha: float = 0.05) -> DataFrame:
    """One-sided pooled two-proportion z-test that ``treatment`` converts better than ``control``.

    z = (p_b - p_a) / sqrt(p (1 - p) (1/n_a + 1/n_b)) with the pooled rate p and
    no continuity correction; p_value = 1 - Phi(z).  z and p_value are NULL
    when the pooled variance is zero.
    """
    by = list(by)
    is_a, is_b = F.col(arm) == control, F.col(arm) == treatment
    stats = df.groupBy(*by).agg(
        F.count_if(is_a).alias("n_a"), F.count_if(is_b).alias("n_b"),
        F.count_if(is_a & F.col(flag)).alias("x_a"), F.count_if(is_b & F.col(flag)).alias("x_b"))
    n_a, n_b = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    p_a, p_b = F.try_divide(F.col("x_a"), n_a), F.try_divide(F.col("x_b"), n_b)
    pooled = F.try_divide(F.col("x_a") + F.col("x_b"), n_a + n_b)
    var = pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), n_a) + F.try_divide(F.lit(1.0), n_b))
    z = F.when(var > 0, (p_b - p_a) / F.sqrt(var))
    out = stats.withColumn("z", z).withColumn("p_value", normal_sf("z"))
    return out.withColumn("significant", F.coalesce(F.col("p_value") < alpha, F.lit(False)))


def _welch(rows: DataFrame, is1: Column, is2: Column, by: list[str]) -> DataFrame:
    """Size, mean and Welch's t with its degrees of freedom for the values ``_x`` of two samples."""
    moments = rows.groupBy(*by).agg(
        F.count_if(is1).alias("n1"), F.count_if(is2).alias("n2"),
        F.avg(F.when(is1, F.col("_x"))).alias("mean1"), F.avg(F.when(is2, F.col("_x"))).alias("mean2"),
        F.var_samp(F.when(is1, F.col("_x"))).alias("_v1"), F.var_samp(F.when(is2, F.col("_x"))).alias("_v2"))
    a = F.try_divide(F.col("_v1"), F.col("n1").cast("double"))
    b = F.try_divide(F.col("_v2"), F.col("n2").cast("double"))
    moments = moments.withColumn("_a", a).withColumn("_bb", b)
    se2 = F.col("_a") + F.col("_bb")
    moments = moments.withColumn("welch_t", F.when(se2 > 0, (F.col("mean1") - F.col("mean2")) / F.sqrt(se2)))
    dfree = F.try_divide(se2 * se2, F.try_divide(F.col("_a") * F.col("_a"), F.col("n1") - 1.0)
                         + F.try_divide(F.col("_bb") * F.col("_bb"), F.col("n2") - 1.0))
    moments = moments.withColumn("welch_df", F.when(se2 > 0, dfree))
    return moments


def welch_test(df: DataFrame, sample: str, value: str, first, second, by: list[str] | tuple = ()) -> DataFrame:
    """Two-sided Welch t-test of the means of two samples: n1, n2, mean1, mean2, welch_t, welch_p.

    t and p are NULL where a sample has fewer than two values or nothing varies.
    """
    by = list(by)
    rows = df.where(F.col(value).isNotNull()).select(*by, F.col(sample).alias("_s"), F.col(value).cast("double").alias("_x"))
    moments = _welch(rows, F.col("_s") == first, F.col("_s") == second, by)
    return moments.select(*by, "n1", "n2", "mean1", "mean2", "welch_t", (2 * student_t_sf(F.abs("welch_t"), "welch_df")).alias("welch_p"))


def two_sample_tests(df: DataFrame, sample: str, value: str, first, second,
                     by: list[str] | tuple = ()) -> DataFrame:
    """One-sided Welch t-test and Mann-Whitney U test that sample ``first`` is greater than ``second``.

    Welch: a = s1^2/n1, b = s2^2/n2, t = (m1 - m2)/sqrt(a + b),
    df = (a + b)^2 / (a^2/(n1-1) + b^2/(n2-1)), p = upper Student t tail.
    Mann-Whitney: U = R1 - n1(n1+1)/2 with midranks over both samples,
    z = (U - n1 n2/2 - 0.5)/sigma with the tie-corrected variance
    sigma^2 = n1 n2/12 (n + 1 - sum(t^3 - t)/(n(n-1))), p = 1 - Phi(z).
    Rows whose sample is neither label, or whose value is NULL, are ignored.
    """
    by = list(by)
    rows = df.where(F.col(sample).isin(first, second) & F.col(value).isNotNull()).select(
        *by, F.col(sample).alias("_s"), F.col(value).cast("double").alias("_x"))
    is1, is2 = F.col("_s") == first, F.col("_s") == second
    moments = _welch(rows, is1, is2, by)
    counts = count_values(rows, "_x", by, weights={"_c1": F.col("_s") == first})
    ranked = midranks(counts, by)
    rank_stats = ranked.groupBy(*by).agg(
        F.sum(F.col("_rank") * F.col("_c1")).alias("_r1"),
        F.sum(F.pow(F.col("_cnt").cast("double"), 3) - F.col("_cnt").cast("double")).alias("_ties"))
    out = join_keys(moments, rank_stats, by, "left")
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    n = n1 + n2
    u = F.col("_r1") - n1 * (n1 + 1) / 2.0
    sigma2 = n1 * n2 / 12.0 * ((n + 1) - F.try_divide(F.col("_ties"), n * (n - 1)))
    out = out.withColumn("mw_u", u).withColumn(
        "_mwz", F.when(sigma2 > 0, (u - n1 * n2 / 2.0 - 0.5) / F.sqrt(sigma2)))
    out = out.withColumn("welch_p", student_t_sf("welch_t", "welch_df")).withColumn("mw_p", normal_sf("_mwz"))
    return out.select(*by, "n1", "n2", "mean1", "mean2", "welch_t", "welch_df", "welch_p", "mw_u", "mw_p")


def pearson(df: DataFrame, x: str, y: str, by: list[str] | tuple = (), prefix: str = "pearson") -> DataFrame:
    """Pearson r over complete pairs and its two-sided p from t = r sqrt((n-2)/(1-r^2)), n-2 df."""
    by = list(by)
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    st = pairs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"), F.covar_samp(x, y).alias("_cov"),
        F.stddev_samp(x).alias("_sx"), F.stddev_samp(y).alias("_sy"))
    r = F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))
    st = st.withColumn(f"{prefix}_r", F.when((F.col("_sx") > 0) & (F.col("_sy") > 0), r))
    rr = F.col(f"{prefix}_r")
    t = F.when(F.abs(rr) < 1, rr * F.sqrt((F.col("_n") - 2.0) / (1.0 - rr * rr)))
    st = st.withColumn("_t", t).withColumn("_df", F.col("_n") - 2.0)
    p = F.when(F.abs(rr) >= 1, F.lit(0.0)).otherwise(2.0 * student_t_sf(F.abs(F.col("_t")), F.col("_df")))
    st = st.withColumn(f"{prefix}_p", F.when((F.col("_n") > 2) & rr.isNotNull(), p))
    return st.select(*by, F.col("_n").alias("n"), f"{prefix}_r", f"{prefix}_p")


def with_midrank(df: DataFrame, value: str, out: str, by: list[str] | tuple = ()) -> DataFrame:
    """Attach the midrank of ``value`` within each group as column ``out`` (NULL values get NULL)."""
    by = list(by)
    ranks = midranks(count_values(df, value, by), by).select(*by, F.col("_v").alias("__val"),
                                                              F.col("_rank").alias(out))
    left = df.withColumn("__val", F.col(value).cast(dict(ranks.dtypes)["__val"]))
    return join_keys(left, ranks, by + ["__val"], "left").drop("__val")


def spearman(df: DataFrame, x: str, y: str, by: list[str] | tuple = ()) -> DataFrame:
    """Spearman rho: Pearson correlation of midranks (complete pairs), p as for Pearson."""
    by = list(by)
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(*by, x, y)
    ranked = with_midrank(with_midrank(pairs, x, "_rx", by), y, "_ry", by)
    out = pearson(ranked, "_rx", "_ry", by, prefix="spearman")
    return out.withColumnRenamed("spearman_r", "spearman_rho")


def strength_label(c) -> "F.Column":
    """Verbal strength of |rho|: <0.2 very weak, <0.4 weak, <0.6 moderate, <0.8 strong, else very strong."""
    a = F.abs(c)
    return (F.when(a.isNull(), None).when(a < 0.2, "very weak").when(a < 0.4, "weak")
            .when(a < 0.6, "moderate").when(a < 0.8, "strong").otherwise("very strong"))


def linear_trend(df: DataFrame, y: str, order: str, by: list[str] | tuple = ()) -> DataFrame:
    """Least-squares line of ``y`` on the row position x = 0..n-1 (ordered by ``order``) per group.

    The input is an already aggregated series (one row per period), so the
    position window holds one row per period of a group.
    """
    by = list(by)
    w = Window.partitionBy(*by).orderBy(order)
    pos = df.withColumn("x", (F.row_number().over(w) - 1).cast("int"))
    fit = pos.groupBy(*by).agg(F.regr_slope(y, "x").alias("slope"), F.regr_intercept(y, "x").alias("intercept"))
    out = join_keys(pos, fit, by)
    return out.withColumn("fitted", F.col("intercept") + F.col("slope") * F.col("x"))
