"""Marketplace reports against their reference SQL, plus invariants of the audience metrics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kpiforge.plans import marketplace as M
from kpiforge.plans import marketplace_sql as S
from tests.compare import check_query

CASES = [
    ("app_users_clean", M.app_users_clean_table, S.APP_USERS_CLEAN_SQL),
    ("app_events_clean", M.app_events_clean_table, S.APP_EVENTS_CLEAN_SQL),
    ("purchases_clean", M.purchases_clean_table, S.PURCHASES_CLEAN_SQL),
    ("active_users", M.active_users_report, S.ACTIVE_USERS_SQL),
    ("stickiness", M.stickiness_report, S.STICKINESS_SQL),
    ("dau_rolling_mean", M.dau_rolling_mean_report, S.DAU_ROLLING_MEAN_SQL),
    ("event_volume", M.event_volume_report, S.EVENT_VOLUME_SQL),
    ("monthly_event_pivot", M.monthly_event_pivot_report, S.MONTHLY_EVENT_PIVOT_SQL),
    ("revenue_trend", M.revenue_trend_report, S.REVENUE_TREND_SQL),
    ("arpu_by_month", M.arpu_by_month_report, S.ARPU_BY_MONTH_SQL),
    ("revenue_per_base", M.revenue_per_base_report, S.REVENUE_PER_BASE_SQL),
    ("average_order_value", M.average_order_value_report, S.AVERAGE_ORDER_VALUE_SQL),
    ("activation_rate", M.activation_rate_report, S.ACTIVATION_RATE_SQL),
    ("cohort_sizes", M.cohort_sizes_report, S.COHORT_SIZES_SQL),
    ("retention_weekly", M.retention_weekly_report, S.RETENTION_WEEKLY_SQL),
    ("retention_monthly", M.retention_monthly_report, S.RETENTION_MONTHLY_SQL),
    ("cac_by_cohort", M.cac_by_cohort_report, S.CAC_BY_COHORT_SQL),
    ("cumulative_ltv", M.cumulative_ltv_report, S.CUMULATIVE_LTV_SQL),
    ("marketing_roi", M.marketing_roi_report, S.MARKETING_ROI_SQL),
    ("payback_period", M.payback_period_report, S.PAYBACK_PERIOD_SQL),
    ("marketing_unit_economics", M.marketing_unit_economics_report, S.MARKETING_UNIT_ECONOMICS_SQL),
    ("funnel_reach", M.funnel_reach_report, S.FUNNEL_REACH_SQL),
    ("funnel_depth", M.funnel_depth_report, S.FUNNEL_DEPTH_SQL),
    ("user_summary", M.user_summary_report, S.USER_SUMMARY_SQL),
    ("segment_scorecard", M.segment_scorecard_report, S.SEGMENT_SCORECARD_SQL),
    ("cac_by_channel", M.cac_by_channel_report, S.CAC_BY_CHANNEL_SQL),
    ("first_touch_scorecard", M.first_touch_scorecard_report, S.FIRST_TOUCH_SCORECARD_SQL),
    ("category_scorecard", M.category_scorecard_report, S.CATEGORY_SCORECARD_SQL),
    ("top_products", M.top_products_report, S.TOP_PRODUCTS_SQL),
    ("conversion_rates", M.conversion_rates_report, S.CONVERSION_RATES_SQL),
    ("funnel_by_segment", M.funnel_by_segment_report, S.FUNNEL_BY_SEGMENT_SQL),
    ("linear_trend", M.linear_trend_report, S.LINEAR_TREND_SQL),
    ("retention_by_channel", M.retention_by_channel_report, S.RETENTION_BY_CHANNEL_SQL),
    ("repeat_purchase_rate", M.repeat_purchase_rate_report, S.REPEAT_PURCHASE_RATE_SQL),
    ("cohort_ltv_matrix", M.cohort_ltv_matrix_report, S.COHORT_LTV_MATRIX_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, fn, sql):
    check_query(spark, sf001, fn, sql)


@pytest.mark.parametrize("name,fn,sql", CASES[:8], ids=[c[0] for c in CASES[:8]])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, fn, sql):
    check_query(spark, odd_dir, fn, sql)


def test_dau_never_exceeds_mau(spark, sf001):
    au = M.active_users_report(spark, sf001)
    d = au.where("grain = 'day'").select(F.trunc("period_start", "month").alias("m"), F.col("active_users").alias("d"))
    m = au.where("grain = 'month'").select(F.col("period_start").alias("m"), F.col("active_users").alias("mm"))
    assert d.join(m, "m").where("d > mm").count() == 0


def test_shares_sum_to_100(spark, sf001):
    total = M.event_volume_report(spark, sf001).agg(F.sum("share_pct")).first()[0]
    assert abs(total - 100.0) < 0.01 * 15


def test_clean_tables_are_idempotent(spark, sf001):
    _, _, orders = M.load_clean(spark, sf001)
    events = M.load_events(spark, sf001)
    assert events.count() == M.dedup_events(events.withColumn("event_params", F.lit(None))).count()
    assert orders.count() == orders.dropDuplicates(["order_id", "product_id"]).count()
