"""Tail probabilities of the normal, Student t and chi-square distributions.

These run as Arrow-batched pandas UDFs on the one result row of a test (the
data itself is reduced to sufficient statistics by Spark first).  The
Student t tail uses the regularised incomplete beta function evaluated by
its continued fraction (Abramowitz and Stegun 26.5.8, modified Lentz).
"""

from __future__ import annotations

import math
from statistics import NormalDist

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def normal_sf_scalar(z: float) -> float:
    """P(Z > z) for a standard normal Z."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def normal_ppf(p: float) -> float:
    """Standard normal quantile (for parameter-only formulas such as sample sizes)."""
    return NormalDist().inv_cdf(p)


def _betacf(a: float, b: float, x: float) -> float:
    tiny, eps = 1e-300, 1e-16
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        step = d * c
        h *= step
        if abs(step - 1.0) < eps:
            break
    return h


def betainc_regularized(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularised incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def student_t_sf_scalar(t: float, df: float) -> float:
    """P(T > t) for Student's t with ``df`` (possibly fractional) degrees of freedom."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0 if t > 0 else 1.0
    x = df / (df + t * t)
    tail = 0.5 * betainc_regularized(df / 2.0, 0.5, x)
    return tail if t > 0 else 1.0 - tail


def _normal_sf_series():
    """Build a self-contained vectorised normal tail (pickled by value, no package import on workers)."""
    import math as _m

    def sf(z: pd.Series) -> pd.Series:
        return pd.Series([None if pd.isna(v) else 0.5 * _m.erfc(float(v) / _m.sqrt(2.0)) for v in z], dtype="float64")
    return sf


def _student_t_sf_series():
    """Build a self-contained vectorised Student t tail (continued fraction inside the closure)."""
    import math as _m

    def betacf(a, b, x):
        tiny, eps = 1e-300, 1e-16
        qab, qap, qam = a + b, a + 1.0, a - 1.0
        c, d = 1.0, 1.0 - qab * x / qap
        d = 1.0 / (d if abs(d) > tiny else tiny)
        h = d
        for m in range(1, 10_000):
            m2 = 2 * m
            aa = m * (b - m) * x / ((qam + m2) * (a + m2))
            d = 1.0 + aa * d
            d = 1.0 / (d if abs(d) > tiny else tiny)
            c = 1.0 + aa / c
            c = c if abs(c) > tiny else tiny
            h *= d * c
            aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
            d = 1.0 + aa * d
            d = 1.0 / (d if abs(d) > tiny else tiny)
            c = 1.0 + aa / c
            c = c if abs(c) > tiny else tiny
            step = d * c
            h *= step
            if abs(step - 1.0) < eps:
                break
        return h

    def betainc(a, b, x):
        if x <= 0.0:
            return 0.0
        if x >= 1.0:
            return 1.0
        front = _m.exp(_m.lgamma(a + b) - _m.lgamma(a) - _m.lgamma(b) + a * _m.log(x) + b * _m.log1p(-x))
        if x < (a + 1.0) / (a + b + 2.0):
            return front * betacf(a, b, x) / a
        return 1.0 - front * betacf(b, a, 1.0 - x) / b

    def one(t, df):
        if pd.isna(t) or pd.isna(df) or df <= 0:
            return None
        t, df = float(t), float(df)
        if _m.isinf(t):
            return 0.0 if t > 0 else 1.0
        tail = 0.5 * betainc(df / 2.0, 0.5, df / (df + t * t))
        return tail if t > 0 else 1.0 - tail

    def sf(t: pd.Series, df: pd.Series) -> pd.Series:
        return pd.Series([one(a, b) for a, b in zip(t, df)], dtype="float64")
    return sf


def normal_sf(z) -> Column:
    """Upper tail of the standard normal as a Column (NULL stays NULL)."""
    udf = pandas_udf(_normal_sf_series(), DoubleType())
    return udf(F.col(z) if isinstance(z, str) else z)


def student_t_sf(t, df) -> Column:
    """Upper tail of Student's t as a Column (NULL stays NULL)."""
    c = (lambda x: F.col(x) if isinstance(x, str) else x)
    udf = pandas_udf(_student_t_sf_series(), DoubleType())
    return udf(c(t), c(df))


def _chi_square_sf_series():
    """Build a self-contained vectorised chi-square tail: the regularised upper incomplete gamma function Q(df / 2, x / 2)."""
    import math as _m

    def one(x, df):
        if pd.isna(x) or pd.isna(df) or df <= 0:
            return None
        a, x = float(df) / 2.0, float(x) / 2.0
        if x <= 0.0:
            return 1.0
        front = _m.exp(a * _m.log(x) - x - _m.lgamma(a))
        if x < a + 1.0:  # power series of the lower tail
            term = total = 1.0 / a
            k = a
            while term > total * 1e-17:
                k += 1.0
                term *= x / k
                total += term
            return 1.0 - front * total
        # continued fraction of the upper tail, by modified Lentz
        b, c = x + 1.0 - a, 1e300
        d = 1.0 / b
        h = d
        for i in range(1, 100_000):
            n = -i * (i - a)
            b += 2.0
            d = 1.0 / (n * d + b)
            c = b + n / c
            h *= c * d
            if abs(c * d - 1.0) < 1e-16:
                break
        return front * h

    def sf(x: pd.Series, df: pd.Series) -> pd.Series:
        return pd.Series([one(a, b) for a, b in zip(x, df)], dtype="float64")
    return sf


def chi_square_sf(x, df) -> Column:
    """P(X >= x) for a chi-square variable with ``df`` degrees of freedom as a Column (NULL stays NULL)."""
    c = (lambda v: F.col(v) if isinstance(v, str) else v)
    return pandas_udf(_chi_square_sf_series(), DoubleType())(c(x), c(df))
