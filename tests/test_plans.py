"""Plan shape of every report: reduced inputs for windows and Python functions, pruned and filtered scans."""

from __future__ import annotations

import inspect
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kpiforge import session
from kpiforge.operators import profiling
from kpiforge.plans import commerce, marketplace, quality
from tests.plan_shape import node_names, scans, unreduced_nodes


def test_walker_flags_a_window_over_scanned_rows(spark, sf001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf001, "app_events.parquet"))
    over_rows = raw.withColumn("n", F.row_number().over(Window.orderBy("event_time")))
    over_days = (raw.groupBy(F.to_date("event_time").alias("day")).count()
                 .withColumn("n", F.row_number().over(Window.orderBy("day"))))
    assert len(unreduced_nodes(over_rows)) == 1
    assert unreduced_nodes(over_days) == []


def test_event_scan_reads_needed_columns_with_the_year_pushed(spark, sf001):
    event_scans = [s for s in scans(marketplace.active_users_report(spark, sf001)) if "app_events" in s[0]]
    assert event_scans
    for _, schema, pushed in event_scans:
        assert "event_params" not in schema and "received_at" not in schema
        assert "GreaterThanOrEqual(event_time" in pushed and "LessThan(event_time" in pushed


def test_delay_report_reads_only_ids_and_times(spark, sf001):
    (_, schema, _), = scans(quality.late_arrival_report(spark, sf001))
    assert all(c in schema for c in ("event_id", "event_time", "received_at"))
    assert not any(c in schema for c in ("event_params", "user_id", "event_type"))


def test_sales_mart_needs_no_row_expansion(spark, sf001):
    # orders are counted directly (one row per unique order), so only customers need a distinct count
    tables = [spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("shop_orders", "shop_lines")]
    assert "ExpandExec" not in node_names(commerce.sales_mart(*tables))


ONE_SCAN = [marketplace.active_users_report, marketplace.approx_active_users_report, marketplace.stickiness_report, marketplace.conversion_rates_report, marketplace.retention_weekly_report,
            marketplace.retention_monthly_report, marketplace.retention_by_channel_report, quality.attrition_report, quality.integrity_report]


@pytest.mark.parametrize("fn", ONE_SCAN, ids=[fn.__name__ for fn in ONE_SCAN])
def test_event_log_is_read_once(spark, sf001, fn, monkeypatch):
    """Scans of the returned plan and of every table that is stored on the way."""
    found = []
    stored = session.materialize

    def counting(df):
        found.extend(scans(df))
        return stored(df)

    for module in (marketplace, profiling):
        monkeypatch.setattr(module, "materialize", counting)
    found += scans(fn(spark, sf001))
    assert sum("app_events" in path for path, *_ in found) == 1
