"""Reports on small valid inputs with unusual values, against results worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kpiforge.functions import columns
from kpiforge.operators import profiling
from kpiforge.plans import commerce, funding, marketplace, quality
from kpiforge.session import dataset_slot
from kpiforge.sources.tables import FUNDING_TYPES

MONTHS = [dt.date(2024, m, 1) for m in (1, 2, 3)]


def test_money_is_rounded_once(spark):
    rows = [("100.00", 20001), ("0.05", 10), ("0.15", 2), ("-0.15", 2), ("10.00", 3), ("1.00", 0)]
    frame = spark.createDataFrame([(Decimal(t), n) for t, n in rows], "total decimal(38,2), n long")
    found = [r[0] for r in frame.select(commerce.money_per("total", "n")).collect()]
    assert found == [Decimal("0.00"), Decimal("0.01"), Decimal("0.08"), Decimal("-0.08"), Decimal("3.33"), None]


def test_cohort_after_the_last_event_keeps_its_month(spark):
    users = spark.createDataFrame([(1, MONTHS[0]), (2, MONTHS[0]), (3, MONTHS[2])], "user_id long, cohort_month date")
    events = spark.createDataFrame([(1, MONTHS[0]), (2, MONTHS[0]), (1, MONTHS[1])], "user_id long, event_month date")
    found = {(r.cohort_month, r.offset): (r.users, r.retention_pct) for r in marketplace.retention_monthly(users, events).collect()}
    assert found == {(MONTHS[0], 0): (2, 100.0), (MONTHS[0], 1): (1, 50.0), (MONTHS[2], 0): (0, None)}


def test_events_without_a_product_keep_their_row(spark):
    when = dt.datetime(2024, 1, 3)
    events = spark.createDataFrame([(1, 5, when, "view", 7, None), (2, 5, when, "login", None, None), (3, 5, when, "view", 9, None)],
                                   "event_id long, user_id long, event_time timestamp_ntz, event_type string, product_id long, event_params string")
    catalog = spark.createDataFrame([(7, "lamp", "home")], "product_id long, product_name string, category_name string")
    found = {r.event_id: (r.product_id, r.product_name) for r in marketplace.clean_events(events, catalog).collect()}
    assert found == {1: (7, "lamp"), 2: (None, None), 3: (9, None)}


def test_no_payers_and_free_months_give_no_ratio(spark):
    orders = spark.createDataFrame([], "order_id long, user_id long, total_price double, category_name string, quantity long, unit_price double")
    assert marketplace.payer_ltv(orders).first().ltv is None
    row = spark.range(1).select(marketplace.C.safe_div(F.lit(5.0), F.lit(0.0)).alias("roi")).first()
    assert row.roi is None


def test_output_folder_follows_the_path_as_given(spark):
    assert dataset_slot(spark, "job", "hdfs://store/data/") == dataset_slot(spark, "job", "hdfs://store/data")


def test_json_must_be_one_whole_value(spark):
    texts = {None: "null", "": "invalid", "{}": "empty", "{": "invalid", "[1,2]": "no_os", '{"a": 1}': "no_os", '{"os": "x"}': "ok",
             '{"os": "x"} and more': "invalid", '{"os": "x"},{"os": "y"}': "invalid", '{"os": "x"}]': "invalid"}
    frame = spark.createDataFrame([(t,) for t in texts], "p string")
    found = {r.p: (r.kind, r.os) for r in frame.select("p", profiling.payload_class("p").alias("kind"), columns.json_struct("p", ["os"])["os"].alias("os")).collect()}
    assert {p: kind for p, (kind, _) in found.items()} == texts
    assert [p for p, (_, os) in found.items() if os] == ['{"os": "x"}']


def test_visits_end_after_a_pause_but_not_at_midnight(spark):
    def at(day, time):
        return dt.datetime.fromisoformat(f"2024-03-0{day}T{time}")

    events = [(1, at(1, "23:50:00"), "product_view"), (1, at(2, "00:20:00"), "login"), (1, at(2, "00:50:01"), "checkout_start"),
              (1, at(2, "01:20:01"), "add_to_cart"), (2, at(1, "10:00:00"), "login")]
    found = marketplace.sessions(spark.createDataFrame(events, "user_id long, event_time timestamp_ntz, event_type string"))
    assert sorted(map(tuple, found.collect())) == [
        (1, at(1, "23:50:00"), at(2, "00:20:00"), 2, 1), (1, at(2, "00:50:01"), at(2, "01:20:01"), 2, 3), (2, at(1, "10:00:00"), at(1, "10:00:00"), 1, 0)]


def test_funnels_from_active_users(spark):
    events = spark.createDataFrame([(1, "product_view"), (1, "checkout_start"), (2, "login"), (3, "add_to_cart")], "user_id long, event_type string")
    orders = spark.createDataFrame([(1,), (1,), (2,), (9,)], "user_id long")
    found = {(r.funnel, r.step): r.users for r in marketplace.active_user_funnel(events, orders).collect()}
    steps = ["active", *marketplace.FUNNEL_EVENTS, "purchase"]
    assert [found["reach", s] for s in steps] == [3, 1, 1, 1, 0, 3]
    assert [found["depth", s] for s in steps] == [3, 2, 2, 1, 0, 1]


def test_channels_ranked_by_payback(spark):
    users = spark.createDataFrame([(1, "ads"), (2, "ads"), (3, "mail"), (4, "free"), (5, "idle"), (6, None)], "user_id long, acq_channel string")
    first, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 5)
    orders = spark.createDataFrame([(1, first, 200.0), (1, later, 200.0), (2, first, 200.0), (3, first, 100.0), (4, first, 20.0), (6, first, 9.0)],
                                   "user_id long, order_date timestamp_ntz, total_price double")
    budgets = spark.createDataFrame([(" Ads", MONTHS[0], 30.0), ("mail", MONTHS[0], 10.0), ("free", MONTHS[0], 0.0), ("idle", MONTHS[0], 5.0)],
                                    "acq_channel string, spend_month date, budget double")
    found = {r.acq_channel: tuple(r)[1:] for r in marketplace.channel_payback(users, orders, budgets).collect()}
    assert found["ads"][:2] == (2, 15.0) and abs(found["ads"][2] - 200 / 3) < 1e-9 and found["ads"][3:] == (100.0, 2, 2)
    assert found["mail"] == (1, 10.0, 50.0, 50.0, None, 3)
    assert found["free"] == (1, 0.0, None, None, 1, 1)
    assert found["idle"] == (0, None, None, None, None, None)


def test_states_ranked_by_order_value(spark):
    mart = spark.createDataFrame([("B", 3, Decimal("0.30")), ("A", 1, Decimal("0.10")), ("C", 1, Decimal("5.00")), ("C", 1, Decimal("0.01"))],
                                 "customer_state string, orders long, revenue decimal(38,2)")
    found = sorted(map(tuple, commerce.state_order_value(mart, 2).collect()), key=lambda r: r[4])
    assert found == [("C", 2, Decimal("5.01"), Decimal("2.51"), 1, True), ("A", 1, Decimal("0.10"), Decimal("0.10"), 2, True),
                     ("B", 3, Decimal("0.30"), Decimal("0.10"), 3, False)]


def test_return_ratios_hide_outliers_of_their_type(spark):
    years = range(2001, 2007)
    companies = spark.createDataFrame([(dt.date(y, 5, 1), 1e6) for y in years], "mid_funding_at date, seed double")
    companies = companies.select("*", *[F.lit(0.0).alias(t) for t in FUNDING_TYPES if t != "seed"])
    returns = spark.createDataFrame([(y, "seed", 90.0 if y == 2006 else 2.0) for y in years] + [(2001, "grant", 1.0)],
                                    "year long, funding_type string, returned double")
    found = {(r.year, r.funding_type): r.ratio for r in funding.return_ratios(companies, returns).collect()}
    assert found == {**{(y, "seed"): 2.0 for y in years}, (2006, "seed"): None, (2001, "grant"): None}


def test_added_reports_agree_with_those_they_sum_up(spark, sf001):
    tiers = {r.tier: r.sellers for r in commerce.seller_tier_summary_report(spark, sf001).collect()}
    assert tiers == {r.tier: r["count"] for r in commerce.seller_tiers_report(spark, sf001).groupBy("tier").count().collect()}
    visits = marketplace.sessions(marketplace.load_events(spark, sf001)).agg(F.sum("events")).first()[0]
    assert visits == marketplace.load_events(spark, sf001).count()
    profiles = quality.values_per_entity_report(spark, sf001).groupBy("profile").agg(F.sum("entities").alias("n"))
    tests = spark.read.parquet(f"{sf001}/test_assignments.parquet")
    assert {r.profile: r.n for r in profiles.collect()}["tests_per_user"] == tests.select("user_id").distinct().count()


def test_yearly_totals_of_grown_markets(spark, data_root):
    folder = f"{data_root}/sf0.1"  # smaller tables have no such market
    grown = {r.market_group: (r.base_total, r.current_total) for r in funding.growing_segments_report(spark, folder).collect()}
    totals = {(r.market_group, r.year): r.total for r in funding.growing_segment_years_report(spark, folder).collect()}
    assert grown and {m for m, _ in totals} == set(grown)
    assert all((totals[m, 2013], totals[m, 2014]) == pair for m, pair in grown.items())
