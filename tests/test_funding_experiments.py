"""Funding and A/B-test reports against reference SQL; test statistics against direct computation."""

from __future__ import annotations

import math
from statistics import NormalDist

import pytest

from kpiforge.functions.distributions import student_t_sf_scalar
from kpiforge.plans import experiments as X
from kpiforge.plans import experiments_sql as XS
from kpiforge.plans import funding as FD
from kpiforge.plans import funding_sql as FS
from tests.compare import check_query

CASES = [
    ("funding_clean", FD.funding_clean_table, FS.FUNDING_CLEAN_SQL),
    ("market_tiers", FD.market_tiers_report, FS.MARKET_TIERS_SQL),
    ("collapse_rare_markets", FD.collapse_rare_markets_report, FS.COLLAPSE_RARE_MARKETS_SQL),
    ("flag_iqr_outliers", FD.flag_iqr_outliers_report, FS.FLAG_IQR_OUTLIERS_SQL),
    ("outlier_share", FD.outlier_share_report, FS.OUTLIER_SHARE_SQL),
    ("funding_population", FD.funding_population_report, FS.FUNDING_POPULATION_SQL),
    ("round_dynamics", FD.round_dynamics_report, FS.ROUND_DYNAMICS_SQL),
    ("growing_segments", FD.growing_segments_report, FS.GROWING_SEGMENTS_SQL),
    ("instrument_mix", FD.instrument_mix_report, FS.INSTRUMENT_MIX_SQL),
    ("keep_active_years", FD.keep_active_years_report, FS.KEEP_ACTIVE_YEARS_SQL),
    ("funding_duration_groups", FD.funding_duration_groups_report, FS.FUNDING_DURATION_GROUPS_SQL),
    ("minmax_scale", FD.minmax_scale_report, FS.MINMAX_SCALE_SQL),
    ("overlap_report", X.overlap_report, XS.OVERLAP_REPORT_SQL),
    ("participant_coverage", X.participant_coverage_report, XS.PARTICIPANT_COVERAGE_SQL),
    ("arm_balance", X.arm_balance_report, XS.ARM_BALANCE_SQL),
    ("sample_sufficiency", X.sample_sufficiency_report, XS.SAMPLE_SUFFICIENCY_SQL),
    ("experiment_events", X.experiment_events_report, XS.EXPERIMENT_EVENTS_SQL),
    ("within_horizon", X.within_horizon_report, XS.WITHIN_HORIZON_SQL),
    ("funnel_by_arm", X.funnel_by_arm_report, XS.FUNNEL_BY_ARM_SQL),
    ("experiment_user_metrics", X.experiment_user_metrics_report, XS.EXPERIMENT_USER_METRICS_SQL),
    ("arm_scorecard", X.arm_scorecard_report, XS.ARM_SCORECARD_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, fn, sql):
    check_query(spark, sf001, fn, sql)


@pytest.mark.parametrize("name,fn,sql", [CASES[0], CASES[3], CASES[13], CASES[14]], ids=["funding_clean", "flag_iqr", "coverage", "arm_balance"])
def test_on_odd_rows(spark, odd_dir, name, fn, sql):
    check_query(spark, odd_dir, fn, sql)


def test_published_sample_size():
    h = 2 * math.asin(math.sqrt(0.3)) - 2 * math.asin(math.sqrt(0.33))
    z = NormalDist().inv_cdf
    assert math.ceil(2 * ((z(0.975) + z(0.8)) / h) ** 2) == 3762


def test_published_interface_test_p_value(spark):
    # counts of the interface test stated in the case study: 1,377/4,952 against 1,480/5,011
    rows = [("A", True)] * 1377 + [("A", False)] * (4952 - 1377) + [("B", True)] * 1480 + [("B", False)] * (5011 - 1480)
    df = spark.createDataFrame(rows, "arm string, converted boolean")
    from kpiforge.operators.stats import proportion_ztest
    r = proportion_ztest(df, "arm", "converted").first()
    assert round(r.p_value, 4) == 0.0283 and r.significant


def test_ab_decision_matches_direct_formula(spark, sf001):
    r = X.ab_test_decision_report(spark, sf001).first()
    p = (r.converters_a + r.converters_b) / (r.users_a + r.users_b)
    z = (r.rate_b - r.rate_a) / math.sqrt(p * (1 - p) * (1 / r.users_a + 1 / r.users_b))
    assert math.isclose(r.z, z, rel_tol=1e-12)
    assert math.isclose(r.p_value, 1 - NormalDist().cdf(z), abs_tol=1e-12)


def test_student_t_tail_known_values():
    # two-sided 5% critical values: t(10) = 2.228139, t(30) = 2.042272; t(1) is Cauchy
    assert math.isclose(student_t_sf_scalar(2.228138851986, 10), 0.025, rel_tol=1e-7)
    assert math.isclose(student_t_sf_scalar(2.042272456301, 30), 0.025, rel_tol=1e-7)
    assert math.isclose(student_t_sf_scalar(1.0, 1), 0.25, rel_tol=1e-12)
    assert math.isclose(student_t_sf_scalar(-1.0, 1), 0.75, rel_tol=1e-12)


def test_bonus_tests_match_direct_computation(spark, sf001):
    from kpiforge.functions.distributions import normal_sf_scalar
    m = X.experiment_user_metrics_report(spark, sf001).collect()
    a = [r.revenue for r in m if r.arm == "A"]
    b = [r.revenue for r in m if r.arm == "B"]
    got = X.bonus_test_revenue_tests_report(spark, sf001).first()
    n1, n2 = len(b), len(a)
    m1, m2 = sum(b) / n1, sum(a) / n2
    v1 = sum((x - m1) ** 2 for x in b) / (n1 - 1)
    v2 = sum((x - m2) ** 2 for x in a) / (n2 - 1)
    t = (m1 - m2) / math.sqrt(v1 / n1 + v2 / n2)
    assert math.isclose(got.welch_t, t, rel_tol=1e-9)
    allv = sorted(b + a)
    rank = {}
    for v in set(allv):
        first = allv.index(v)
        rank[v] = first + (allv.count(v) + 1) / 2.0
    u = sum(rank[x] for x in b) - n1 * (n1 + 1) / 2
    ties = sum(allv.count(v) ** 3 - allv.count(v) for v in set(allv))
    n = n1 + n2
    sigma = math.sqrt(n1 * n2 / 12.0 * ((n + 1) - ties / (n * (n - 1))))
    assert math.isclose(got.mw_u, u, rel_tol=1e-12)
    assert math.isclose(got.mw_p, normal_sf_scalar((u - n1 * n2 / 2 - 0.5) / sigma), rel_tol=1e-9)
    z = X.bonus_test_ztest_report(spark, sf001).where("scope = 'all'").first()
    assert (z.n_a, z.n_b) == (n2, n1)
