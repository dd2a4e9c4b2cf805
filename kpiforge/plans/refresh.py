"""Nightly refresh of the app's cleaned tables and marketplace report tables, in dependency order.

Cleaned tables are written first and every report is computed from the
written tables, so each report's plan starts at a Parquet scan instead of
re-running the cleaning.  Every table is overwritten, which makes a rerun
after a failure produce the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.plans import marketplace as M
from kpiforge.session import dataset_slot
from kpiforge.sources import read_table, write_table


def marketplace_refresh(spark: SparkSession, base_dir: str, out_root: str, year: int = M.REPORT_YEAR) -> DataFrame:
    """Write cleaned tables then reports under ``out_root``; one row per table with rows written."""
    catalog = read_table(spark, base_dir, "catalog")
    written: list[tuple[str, DataFrame]] = []

    def put(name: str, df: DataFrame, partition_by=None) -> DataFrame:
        back = write_table(df, f"{out_root}/{name}", partition_by)
        written.append((name, back))
        return back

    users = put("app_users_clean", M.clean_users(read_table(spark, base_dir, "app_users")))
    events = put("app_events_clean", M.clean_events(read_table(spark, base_dir, "app_events"), catalog, year),
                 ["event_month"])
    orders = put("purchases_clean", M.clean_purchases(read_table(spark, base_dir, "purchases"), catalog, year))
    budgets = read_table(spark, base_dir, "channel_budgets")
    put("active_users", M.active_users(events))
    put("arpu_by_month", M.arpu_by_month(events, orders))
    put("retention_weekly", M.retention_weekly(M.registered_in(users, year), events))
    put("cac_by_cohort", M.cac_by_cohort(users, orders, budgets))
    put("cumulative_ltv", M.cumulative_ltv(orders))
    put("segment_scorecard", M.segment_scorecard(M.user_summary(users, events, orders)))
    put("funnel_reach", M.funnel_reach(users, events, orders, year))
    parts = [df.agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(name).alias("table_name"), "rows_written")
             for name, df in written]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def marketplace_refresh_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return marketplace_refresh(spark, base_dir, dataset_slot(spark, "marketplace_refresh", base_dir))
