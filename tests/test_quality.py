"""Profiling and data-quality jobs against reference SQL, plus rank-error and sketch properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kpiforge.operators import ranking as R
from kpiforge.operators.outliers import approx_quantiles
from kpiforge.plans import quality as Q
from kpiforge.plans import quality_sql as QS
from tests.compare import check_query

CASES = [
    ("null_profile", Q.null_profile_report, QS.NULL_PROFILE_SQL),
    ("numeric_profile", Q.numeric_profile_report, QS.NUMERIC_PROFILE_SQL),
    ("category_profile", Q.category_profile_report, QS.CATEGORY_PROFILE_SQL),
    ("time_coverage", Q.time_coverage_report, QS.TIME_COVERAGE_SQL),
    ("duplicate_report", Q.duplicate_report, QS.DUPLICATE_REPORT_SQL),
    ("integrity_report", Q.integrity_report, QS.INTEGRITY_REPORT_SQL),
    ("rule_violations", Q.rule_violations_report, QS.RULE_VIOLATIONS_SQL),
    ("id_format_profile", Q.id_format_profile_report, QS.ID_FORMAT_PROFILE_SQL),
    ("payload_pattern_profile", Q.payload_pattern_profile_report, QS.PAYLOAD_PATTERN_PROFILE_SQL),
    ("multiplicity_profile", Q.multiplicity_profile_report, QS.MULTIPLICITY_PROFILE_SQL),
    ("value_counts", Q.value_counts_report, QS.VALUE_COUNTS_SQL),
    ("late_arrival_report", Q.late_arrival_report, QS.LATE_ARRIVAL_REPORT_SQL),
    ("reconcile_totals", Q.reconcile_totals_report, QS.RECONCILE_TOTALS_SQL),
    ("histogram", Q.histogram_report, QS.HISTOGRAM_SQL),
    ("box_summary", Q.box_summary_report, QS.BOX_SUMMARY_SQL),
    ("mask_iqr_outliers", Q.mask_iqr_outliers_report, QS.MASK_IQR_OUTLIERS_SQL),
    ("attrition_report", Q.attrition_report, QS.ATTRITION_REPORT_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, fn, sql):
    check_query(spark, sf001, fn, sql)


@pytest.mark.parametrize("name,fn,sql", CASES[:1] + CASES[4:6], ids=["null_profile", "duplicate_report", "integrity"])
def test_on_odd_rows(spark, odd_dir, name, fn, sql):
    check_query(spark, odd_dir, fn, sql)


def _brute_linear(vals, p):
    s = sorted(vals)
    h = (len(s) - 1) * p
    lo, hi = int(h // 1), int(-(-h // 1))
    return s[lo] + (h - lo) * (s[hi] - s[lo])


@pytest.mark.parametrize("buckets", [1, R.BUCKETS_PER_DOUBLING])
def test_exact_quantiles(spark, buckets):
    # a hot group holding most rows, many ties, a NULL group and NULL/NaN values
    rows = [("hot", float(i % 97)) for i in range(3000)] + [("cold", float(i) * (-1) ** i) for i in range(7)]
    rows += [(None, 5.0), (None, 1.0), ("cold", None), ("cold", float("nan"))]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r.g, r.p): r.value for r in R.quantiles(df, "x", probs, ["g"], buckets=buckets).collect()}
    disc = {(r.g, r.p): r.value for r in R.quantiles(df, "x", probs, ["g"], method="discrete", buckets=buckets).collect()}
    import math
    for g in ("hot", "cold", None):
        vals = [x for gg, x in rows if gg == g and x is not None and not math.isnan(x)]
        s = sorted(vals)
        for p in probs:
            assert got[(g, p)] == pytest.approx(_brute_linear(vals, p))
            k = max(math.ceil(len(s) * p) - 1, 0)
            assert disc[(g, p)] == s[k]


def test_midranks_match_average_ranks(spark):
    vals = [3.0, 1.0, 3.0, 2.0, 3.0, 5.0, 1.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    ranks = {r._v: r._rank for r in R.midranks(R.count_values(df, "x")).collect()}
    assert ranks == {1.0: 1.5, 2.0: 3.0, 3.0: 5.0, 5.0: 7.0}


def test_profiles_of_other_tables(spark, sf001):
    hours = spark.read.parquet(f"{sf001}/book_usage.parquet").where("hours is not null and not isnan(hours)").count()
    for group in (None, "usage_geo_id_name"):
        assert sum(r.rows for r in Q.histogram_report(spark, sf001, 10, "book_usage", "hours", group).collect()) == hours
    total = spark.read.parquet(f"{sf001}/purchases.parquet").where("total_price is not null").count()
    assert [(r.group_value, r.n) for r in Q.box_summary_report(spark, sf001, "purchases", "total_price", None).collect()] == [(None, total)]
    assert sum(r["count"] for r in Q.numeric_profile_report(spark, sf001, "purchases", ["total_price"], ["quantity"]).collect()) == total
    assert [r.column_name for r in Q.category_profile_report(spark, sf001, "app_events", ["event_type"]).collect()] == ["event_type"]
    assert len(Q.approx_quantiles_report(spark, sf001, "book_usage", "hours", None).collect()) == 5


def test_approx_quantiles_rank_error(spark, sf001):
    eps = 0.001
    q = Q.approx_quantiles_report(spark, sf001).collect()
    p = spark.read.parquet(f"{sf001}/purchases.parquet")
    for r in q:
        g = p.where(F.col("quantity").cast("string") == r.group_value).select("total_price")
        n = g.count()
        below = g.where(F.col("total_price") < r.value).count()
        at_most = g.where(F.col("total_price") <= r.value).count()
        assert below <= (r.p + eps) * n + 1 and at_most >= (r.p - eps) * n - 1


def test_approx_active_users_within_five_percent(spark, sf001):
    from kpiforge.plans import marketplace as M
    exact = {(r.grain, r.period_start): r.active_users for r in M.active_users_report(spark, sf001).collect()}
    approx = {(r.grain, r.period_start): r.active_users for r in M.approx_active_users_report(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_approx_quantiles_operator_on_skewed_group(spark):
    rows = [("a", float(i)) for i in range(10_000)]
    q = {r.p: r.value for r in approx_quantiles(spark.createDataFrame(rows, "g string, x double"), "x", ["g"]).collect()}
    assert abs(q[0.5] - 5000) <= 10 + 1
