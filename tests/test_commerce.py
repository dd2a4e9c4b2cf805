"""Second-shop marts and reports against their reference SQL, plus mart invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kpiforge.plans import commerce as K
from kpiforge.plans import commerce_sql as S
from tests.compare import check_query

CASES = [
    ("review_scores_clean", K.review_scores_clean_report, S.REVIEW_SCORES_CLEAN_SQL),
    ("delivery_mart", K.delivery_mart_table, S.DELIVERY_MART_SQL),
    ("sales_mart", K.sales_mart_table, S.SALES_MART_SQL),
    ("seller_mart", K.seller_mart_table, S.SELLER_MART_SQL),
    ("pooled_late_rate", K.pooled_late_rate_report, S.POOLED_LATE_RATE_SQL),
    ("delay_tiers", K.delay_tiers_report, S.DELAY_TIERS_SQL),
    ("worst_states_series", K.worst_states_series_report, S.WORST_STATES_SERIES_SQL),
    ("sales_summary", K.sales_summary_report, S.SALES_SUMMARY_SQL),
    ("like_for_like_growth", K.like_for_like_growth_report, S.LIKE_FOR_LIKE_GROWTH_SQL),
    ("top_states_with_other", K.top_states_with_other_report, S.TOP_STATES_WITH_OTHER_SQL),
    ("hierarchical_aov", K.hierarchical_aov_report, S.HIERARCHICAL_AOV_SQL),
    ("kpi_summary", K.kpi_summary_report, S.KPI_SUMMARY_SQL),
    ("seller_tiers", K.seller_tiers_report, S.SELLER_TIERS_SQL),
    ("problem_seller_share", K.problem_seller_share_report, S.PROBLEM_SELLER_SHARE_SQL),
    ("score_by_volume", K.score_by_volume_report, S.SCORE_BY_VOLUME_SQL),
    ("negative_rate_by_state", K.negative_rate_by_state_report, S.NEGATIVE_RATE_BY_STATE_SQL),
    ("critical_sellers", K.critical_sellers_report, S.CRITICAL_SELLERS_SQL),
    ("anomalous_cells", K.anomalous_cells_report, S.ANOMALOUS_CELLS_SQL),
    ("threshold_alerts", K.threshold_alerts_report, S.THRESHOLD_ALERTS_SQL),
    ("flag_min_support", K.flag_min_support_report, S.FLAG_MIN_SUPPORT_SQL),
    ("mart_extracts", K.mart_extracts_report, S.MART_EXTRACTS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, fn, sql):
    check_query(spark, sf001, fn, sql)


@pytest.mark.parametrize("name,fn,sql", CASES[:4], ids=[c[0] for c in CASES[:4]])
def test_marts_on_odd_rows(spark, odd_dir, name, fn, sql):
    check_query(spark, odd_dir, fn, sql)


def test_review_score_rules(spark):
    # made-up review rows for the test, including dirty scores
    rows = [("r1", "o1", "5"), ("r2", "o1", " 4"), ("r3", "o2", "five"), ("r4", "o2", "0"), ("r5", "o3", "10"),
            ("r6", "o3", ""), ("r7", "o4", None), ("r8", "o4", "\t1 ")]
    df = spark.createDataFrame([(a, b, c, "2018-01-01 00:00:00", "2018-01-02 00:00:00") for a, b, c in rows],
                               "review_id string, order_id string, review_score string, review_creation_date string, "
                               "review_answer_timestamp string")
    kept = {r.review_id: r.review_score for r in K.clean_review_scores(df).collect()}
    assert kept == {"r1": 5, "r2": 4, "r8": 1}


def test_pooled_shares_and_tiers(spark, sf001):
    shares = K.top_states_with_other_report(spark, sf001).agg(F.sum("share_pct")).first()[0]
    assert abs(shares - 100.0) <= 0.06
    tiers = {r.tier for r in K.seller_tiers_report(spark, sf001).collect()}
    assert tiers <= {"insufficient", "excellent", "good", "average", "problematic"}


def test_delay_score_relation_matches_direct_statistics(spark, data_root):
    import os
    sf001 = os.path.join(data_root, "sf0.1")
    import math
    rows = K.delay_score_relation_report(spark, sf001).collect()
    xs = [r.mean_late_pct for r in rows]
    ys = [r.mean_score for r in rows]
    n = len(rows)
    if n < 3:
        pytest.skip("too few states with enough orders at this scale")

    def pearson(a, b):
        ma, mb = sum(a) / n, sum(b) / n
        cov = sum((x - ma) * (y - mb) for x, y in zip(a, b))
        return cov / math.sqrt(sum((x - ma) ** 2 for x in a) * sum((y - mb) ** 2 for y in b))

    def ranks(a):
        s = sorted(a)
        return [(s.index(v) + 1 + len(s) - s[::-1].index(v)) / 2.0 for v in a]

    assert math.isclose(rows[0].pearson_r, pearson(xs, ys), rel_tol=1e-9)
    assert math.isclose(rows[0].spearman_rho, pearson(ranks(xs), ranks(ys)), rel_tol=1e-9)
    assert rows[0].states == n


def test_seller_mart_weights_lines_by_reviews_like_the_pair_join(spark):
    # order o1: two lines of seller s1, one of s2, two valid reviews and one with an invalid score;
    # o2: one line of s1 and no review; o3 is not delivered; o4: one line of s2 with one review
    orders = spark.createDataFrame(
        [("o1", "delivered"), ("o2", "delivered"), ("o3", "canceled"), ("o4", "delivered")],
        "order_id string, order_status string")
    lines = spark.createDataFrame(
        [("o1", 1, "s1", "SP"), ("o1", 2, "s1", "SP"), ("o1", 3, "s2", "RJ"), ("o2", 1, "s1", "SP"),
         ("o3", 1, "s1", "SP"), ("o4", 1, "s2", "RJ")],
        "order_id string, order_item_id int, seller_id string, seller_state string")
    reviews = spark.createDataFrame(
        [("r1", "o1", "1"), ("r2", "o1", " 5 "), ("r3", "o1", "x"), ("r4", "o3", "2"), ("r5", "o4", "4")],
        "review_id string, order_id string, review_score string").withColumns(
        {"review_creation_date": F.lit(None).cast("string"), "review_answer_timestamp": F.lit(None).cast("string")})
    got = {r.seller_id: r.asDict() for r in K.seller_mart(orders, lines, reviews).collect()}
    # brute force: every (line, valid review) pair of a delivered order is one row
    valid = {"o1": [1, 5], "o4": [4]}
    pairs = {}
    for o, _, seller, _ in [("o1", 1, "s1", "SP"), ("o1", 2, "s1", "SP"), ("o1", 3, "s2", "RJ"), ("o4", 1, "s2", "RJ")]:
        pairs.setdefault(seller, []).extend((o, s) for s in valid[o])
    assert set(got) == set(pairs)
    for seller, rows in pairs.items():
        scores = [s for _, s in rows]
        assert got[seller]["total_orders"] == len(rows)
        assert got[seller]["distinct_orders"] == len({o for o, _ in rows})
        assert got[seller]["avg_score"] == round(sum(scores) / len(scores), 2)
        assert got[seller]["negative"] == sum(s <= 2 for s in scores)
        assert got[seller]["positive"] == sum(s >= 4 for s in scores)
