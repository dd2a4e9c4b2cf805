"""Listing and listening reports against their reference SQL, and the two-sample tests by brute force."""

from __future__ import annotations

import math

import pytest

from kpiforge.plans import listening as LS


def _brute_tests(x1, x2):
    """Welch and Mann-Whitney statistics computed directly from the two samples."""
    n1, n2 = len(x1), len(x2)
    m1, m2 = sum(x1) / n1, sum(x2) / n2
    v1 = sum((v - m1) ** 2 for v in x1) / (n1 - 1)
    v2 = sum((v - m2) ** 2 for v in x2) / (n2 - 1)
    a, b = v1 / n1, v2 / n2
    t = (m1 - m2) / math.sqrt(a + b)
    df = (a + b) ** 2 / (a * a / (n1 - 1) + b * b / (n2 - 1))
    allv = sorted([(v, 1) for v in x1] + [(v, 2) for v in x2])
    ranks, i = {}, 0
    while i < len(allv):
        j = i
        while j < len(allv) and allv[j][0] == allv[i][0]:
            j += 1
        ranks[allv[i][0]] = (i + 1 + j) / 2.0
        i = j
    u = sum(ranks[v] for v in x1) - n1 * (n1 + 1) / 2
    return n1, n2, m1, m2, t, df, u


def test_city_test_matches_brute_force(spark, sf001):
    per = LS.hours_per_user_city(LS.usage(spark, sf001)).collect()
    by_user = {}
    for r in per:
        by_user.setdefault(r.puid, []).append(r)
    single = [rs[0] for rs in by_user.values() if len(rs) == 1]
    x1 = [r.hours for r in single if r.city == "Lakeside"]
    x2 = [r.hours for r in single if r.city == "Harborview"]
    got = LS.listening_city_test_report(spark, sf001).first()
    n1, n2, m1, m2, t, df, u = _brute_tests(x1, x2)
    assert (got.n1, got.n2) == (n1, n2)
    assert math.isclose(got.mean1, m1, rel_tol=1e-9) and math.isclose(got.welch_t, t, rel_tol=1e-9)
    assert math.isclose(got.welch_df, df, rel_tol=1e-9) and math.isclose(got.mw_u, u, rel_tol=1e-12)
    assert 0.0 <= got.welch_p <= 1.0 and 0.0 <= got.mw_p <= 1.0
