"""Marketplace app analytics: cleaned tables, audience, monetisation, cohorts, funnels and segments.

Raw inputs are the app's accounts (``app_users``), event log
(``app_events``), order lines (``purchases``), product ``catalog`` and
monthly ``channel_budgets``.  The three ``clean_*`` functions build the
cleaned tables every report starts from; each report is a lazy plan over
them.  Per-user facts are always reduced per user first (one shuffle) and
only then joined to users, which keeps joins one-to-one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions import columns as C
from kpiforge.operators.joins import join_keys, mark
from kpiforge.operators.ranking import quantiles
from kpiforge.operators.reshape import step_conversions, top_k, unpivot_columns, with_share
from kpiforge.session import dataset_slot, materialize
from kpiforge.sources import read_table, write_table

LOAD_TEST_USER = 777          # internal load-test account, excluded from activity metrics
COMMISSION = 0.05             # platform take rate on order value
REPORT_YEAR = 2024
# The four funnel event types, in funnel order.
FUNNEL_EVENTS = ["product_view", "add_to_cart", "checkout_start", "checkout_complete"]
#: Events equal in these are deliveries of one event.
EVENT_KEY = ["user_id", "event_time", "event_type", "product_id"]
SESSION_GAP_MINUTES = 30
USER_ATTRIBUTES = ["age", "gender", "region", "acq_channel", "buyer_segment"]


# ---------------------------------------------------------------- cleaning

def clean_users(users: DataFrame) -> DataFrame:
    """Flatten the JSON attributes of accounts and normalise their text.

    Every attribute is trimmed; gender, channel and segment are lower-cased,
    region title-cased; age keeps its trimmed text.  Adds the Monday of the
    registration week and the first day of its month.  No row is dropped.
    """
    attrs = C.json_struct("user_params", USER_ATTRIBUTES)
    df = users.select("user_id", "registration_date", attrs.alias("a"))
    t = {k: C.trim_ws(F.col(f"a.{k}")) for k in USER_ATTRIBUTES}
    return df.select(
        "user_id", "registration_date",
        t["age"].alias("age"), F.lower(t["gender"]).alias("gender"), C.title_case(t["region"]).alias("region"),
        F.lower(t["acq_channel"]).alias("acq_channel"), F.lower(t["buyer_segment"]).alias("buyer_segment"),
        C.week_start("registration_date").alias("cohort_week"), C.month_start("registration_date").alias("cohort_month"))


def product_names(catalog: DataFrame) -> DataFrame:
    """Catalogue with trimmed, lower-cased category names."""
    return catalog.select("product_id", "product_name", F.lower(C.trim_ws("category_name")).alias("category_name"))


def year_of_events(events: DataFrame, year: int = REPORT_YEAR, exclude_user: int | None = LOAD_TEST_USER) -> DataFrame:
    """One year of the raw log without the load-test account; a range on the raw time, so it reaches the scan."""
    ev = events.where(C.year_range("event_time", year))
    return ev if exclude_user is None else ev.where(F.col("user_id") != exclude_user)


def with_periods(events: DataFrame) -> DataFrame:
    return events.withColumns({"event_week": C.week_start("event_time"), "event_month": C.month_start("event_time")})


def activity(events: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Who did what and when in one year, repeated deliveries included.

    For reports that count distinct users or set flags per user: a repeat cannot change
    them, so the log need not be shuffled to remove it.
    """
    return with_periods(year_of_events(events, year).select("user_id", "event_time", "event_type"))


def unique_events(events: DataFrame) -> DataFrame:
    """Events once each, with os and device (trimmed, lower-cased) in place of the payload.

    The two short values are taken out before the shuffle, so payloads never cross it.
    """
    payload = C.json_struct("event_params", ["os", "device"])
    flat = events.select("event_id", *EVENT_KEY, payload.alias("_p")).select(
        "event_id", *EVENT_KEY, *[F.lower(C.trim_ws(F.col(f"_p.{c}"))).alias(c) for c in ("os", "device")])
    return with_periods(dedup_events(flat))


def dedup_events(ev: DataFrame) -> DataFrame:
    """Keep the smallest event id per (user, time, type, product), NULLs equal; map-side combined per key."""
    rest = [c for c in ev.columns if c not in EVENT_KEY and c != "event_id"]
    return ev.groupBy(*EVENT_KEY).agg(F.min(F.struct("event_id", *rest)).alias("_first")).select(
        F.col("_first.event_id").alias("event_id"), *EVENT_KEY, *[F.col(f"_first.{c}").alias(c) for c in rest])


def clean_events(events: DataFrame, catalog: DataFrame, year: int = REPORT_YEAR,
                 exclude_user: int | None = LOAD_TEST_USER) -> DataFrame:
    """One year of unique events of all accounts but the load-test one, with product names."""
    ev = unique_events(year_of_events(events, year, exclude_user))
    names = catalog.select("product_id", "product_name")
    # Most events carry no product: a second key spreads them, so they never pile into one join partition.
    spread = F.when(F.col("product_id").isNull(), F.pmod("event_id", F.lit(1000)) + 1).otherwise(0)
    keyed = names.select(F.col("product_id").alias("_key"), F.lit(0).cast("long").alias("_spread"), "product_name")
    out = ev.withColumns({"_key": F.coalesce("product_id", F.lit(0)), "_spread": spread}).join(keyed, ["_key", "_spread"], "left")
    return out.select("event_id", "user_id", "event_time", "event_type", "os", "device", "product_id", "product_name",
                      "event_week", "event_month")


def clean_purchases(purchases: DataFrame, catalog: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """One year of order lines, one row per (order, product), with product name and category.

    Lines with zero quantity, negative prices or inconsistent totals are kept
    unchanged; those are reported by the data-quality jobs, not hidden here.
    """
    lines = purchases.where(C.year_range("order_date", year)).dropDuplicates(["order_id", "product_id"])
    out = lines.join(product_names(catalog), "product_id", "left")
    return out.select(
        "order_id", "user_id", "order_date", "product_id", "product_name", "category_name",
        "quantity", "unit_price", "total_price",
        C.week_start("order_date").alias("order_week"), C.month_start("order_date").alias("order_month"))


def clean_budgets(budgets: DataFrame) -> DataFrame:
    """Channel budgets with trimmed, lower-cased channel names (the export index column dropped)."""
    return budgets.select(F.lower(C.trim_ws("acq_channel")).alias("acq_channel"), "spend_month", "budget")


def load_clean(spark: SparkSession, base_dir: str, year: int = REPORT_YEAR):
    """(users, activity, purchases) of ``base_dir``; see :func:`load_events` where every event must count once."""
    catalog = read_table(spark, base_dir, "catalog")
    users = clean_users(read_table(spark, base_dir, "app_users"))
    events = activity(read_table(spark, base_dir, "app_events"), year)
    orders = clean_purchases(read_table(spark, base_dir, "purchases"), catalog, year)
    return users, events, orders


def load_events(spark: SparkSession, base_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """One year of unique events with os and device."""
    return unique_events(year_of_events(read_table(spark, base_dir, "app_events"), year))


def registered_in(users: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    return users.where(C.year_range("registration_date", year))


# ---------------------------------------------------------------- cleaned tables (written)

def app_users_clean_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the cleaned account table and return it read back."""
    users = clean_users(read_table(spark, base_dir, "app_users"))
    return write_table(users, dataset_slot(spark, "app_users_clean", base_dir))


def app_events_clean_table(spark: SparkSession, base_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Write one year of cleaned events partitioned by month and return it read back."""
    catalog = read_table(spark, base_dir, "catalog")
    events = clean_events(read_table(spark, base_dir, "app_events"), catalog, year)
    path = dataset_slot(spark, "app_events_clean", base_dir)
    written = write_table(events, path, partition_by=["event_month"])
    return written.select(*events.columns)


def purchases_clean_table(spark: SparkSession, base_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Write one year of cleaned order lines and return them read back."""
    catalog = read_table(spark, base_dir, "catalog")
    orders = clean_purchases(read_table(spark, base_dir, "purchases"), catalog, year)
    return write_table(orders, dataset_slot(spark, "purchases_clean", base_dir))


# ---------------------------------------------------------------- audience

def user_days(events: DataFrame) -> DataFrame:
    """Distinct (user, day) pairs: the base of every active-user count."""
    return events.select("user_id", F.to_date("event_time").alias("day")).distinct()


#: Lengths of periods in which active users are counted, with the first day of a date's period.
GRAINS = {"day": lambda day: F.col(day), "week": C.week_start, "month": C.month_start}


def _periods(day: str, grains: list[str]) -> F.Column:
    """The periods that a date lies in, one of each length."""
    return F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), GRAINS[g](day).alias("period_start")) for g in grains])).alias("_p")


def active_users(events: DataFrame, grains: tuple[str, ...] = ("day", "week", "month")) -> DataFrame:
    """Distinct active users per day, Monday week and month, as (grain, period_start, active_users).

    The log is read once and reduced to one row per user and day; each of these then counts in one
    period of every length.
    """
    rows = user_days(events).select("user_id", _periods("day", list(grains))).select("user_id", "_p.*")
    return rows.groupBy("grain", "period_start").agg(F.count_distinct("user_id").alias("active_users"))


def active_users_report(spark: SparkSession, base_dir: str) -> DataFrame:
    _, events, _ = load_clean(spark, base_dir)
    return active_users(events)


def approx_active_users_report(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Active users per day, week and month with HyperLogLog sketches (relative std error ``rsd``).

    Each day gets a sketch, merged map-side, so the shuffle carries sketches instead of user ids;
    those of longer periods are unions of the days'.  At rsd = 1% a 5% error is a five-sigma
    event.  The set of periods is exact.
    """
    _, events, _ = load_clean(spark, base_dir)
    size = math.ceil(math.log2((1.04 / rsd) ** 2))
    days = events.groupBy(F.to_date("event_time").alias("day")).agg(F.hll_sketch_agg("user_id", F.lit(size)).alias("_users"))
    rows = days.select("_users", _periods("day", list(GRAINS))).select("_users", "_p.*")
    return rows.groupBy("grain", "period_start").agg(F.hll_sketch_estimate(F.hll_union_agg("_users")).alias("active_users"))


def daily_active(events: DataFrame) -> DataFrame:
    return user_days(events).groupBy("day").agg(F.count(F.lit(1)).alias("active_users"))


def stickiness(events: DataFrame) -> DataFrame:
    """Per month: mean DAU over days with events, MAU and 100 * mean DAU / MAU (2 places)."""
    counts = active_users(events, ("day", "month"))
    out = counts.groupBy(C.month_start("period_start").alias("month")).agg(
        F.avg(F.when(F.col("grain") == "day", F.col("active_users"))).alias("mean_dau"), F.max(F.when(F.col("grain") == "month", F.col("active_users"))).alias("mau"))
    return out.select("month", "mean_dau", "mau",
                      F.round(100.0 * F.col("mean_dau") / F.col("mau"), 2).alias("stickiness_pct"))


def stickiness_report(spark: SparkSession, base_dir: str) -> DataFrame:
    _, events, _ = load_clean(spark, base_dir)
    return stickiness(events)


def dau_rolling_mean_report(spark: SparkSession, base_dir: str, window_rows: int = 7) -> DataFrame:
    """Trailing mean of DAU over the current and up to six preceding days with events (by row).

    The window runs over the daily series (one row per day), not over events.
    """
    _, events, _ = load_clean(spark, base_dir)
    daily = daily_active(events)
    w = Window.orderBy("day").rowsBetween(-(window_rows - 1), Window.currentRow)
    return daily.select("day", "active_users", F.avg("active_users").over(w).alias("rolling_mean"))


def event_volume_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, distinct users and share of all events per event type (load-test account excluded)."""
    events = load_events(spark, base_dir)
    per_type = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"),
                                                F.count_distinct("user_id").alias("users"))
    return with_share(per_type, "events", "share_pct")


def monthly_event_pivot_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel events per month as one column per event type (0 where none).

    The pivot values are passed explicitly, so Spark runs no extra job to
    discover them.
    """
    events = load_events(spark, base_dir)
    wide = (events.where(F.col("event_type").isin(FUNNEL_EVENTS))
            .groupBy("event_month").pivot("event_type", FUNNEL_EVENTS).agg(F.count(F.lit(1))))
    return wide.select("event_month", *[F.coalesce(F.col(e), F.lit(0)).cast("long").alias(e) for e in FUNNEL_EVENTS])


# ---------------------------------------------------------------- monetisation

def with_revenue(orders: DataFrame) -> DataFrame:
    return orders.withColumn("revenue", F.col("total_price") * F.lit(COMMISSION))


def revenue_trend(orders: DataFrame) -> DataFrame:
    """Monthly order value, commission revenue and month-on-month change (percent, 2 places)."""
    monthly = with_revenue(orders).groupBy(F.col("order_month").alias("month")).agg(
        F.sum("total_price").alias("gmv"), F.sum("revenue").alias("revenue"))
    prev = F.lag("revenue").over(Window.orderBy("month"))
    mom = F.when(prev != 0, 100.0 * (F.col("revenue") / prev - 1.0))
    return monthly.select("month", F.round("gmv", 2).alias("gmv"), F.round("revenue", 2).alias("revenue"),
                          F.round(mom, 2).alias("mom_pct"))


def revenue_trend_report(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, orders = load_clean(spark, base_dir)
    return revenue_trend(orders)


def linear_trend_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of the monthly commission revenue (as reported, 2 places) against position 0..n-1."""
    from kpiforge.operators.stats import linear_trend
    _, _, orders = load_clean(spark, base_dir)
    fit = linear_trend(revenue_trend(orders).select("month", "revenue"), "revenue", "month")
    return fit.select("month", "x", "revenue", "fitted", "slope", "intercept")


def arpu_by_month(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month with events: actives, payers (counted independently), revenue, ARPU, ARPPU, paying share."""
    active = events.groupBy(F.col("event_month").alias("month")).agg(F.count_distinct("user_id").alias("active_users"))
    paid = with_revenue(orders).groupBy(F.col("order_month").alias("month")).agg(
        F.count_distinct("user_id").alias("payers"), F.sum("revenue").alias("revenue"))
    out = active.join(paid, "month", "left").fillna({"payers": 0, "revenue": 0.0})
    return out.select("month", "active_users", "payers", "revenue",
                      (F.col("revenue") / F.col("active_users")).alias("arpu"),
                      C.safe_div("revenue", "payers").alias("arppu"),
                      (100.0 * F.col("payers") / F.col("active_users")).alias("paying_pct"))


def arpu_by_month_report(spark: SparkSession, base_dir: str) -> DataFrame:
    _, events, orders = load_clean(spark, base_dir)
    return arpu_by_month(events, orders)


def revenue_per_base_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annual revenue per registered, active and paying user, with the loss of base between them."""
    users, events, orders = load_clean(spark, base_dir)
    reg = registered_in(users).agg(F.count_distinct("user_id").alias("registered"))
    act = events.agg(F.count_distinct("user_id").alias("active"))
    pay = with_revenue(orders).agg(F.count_distinct("user_id").alias("paying"), F.sum("revenue").alias("revenue"))
    one = join_keys(join_keys(reg, act, []), pay, [])
    rows = one.select(F.col("revenue"), F.explode(F.array(
        F.struct(F.lit(1).alias("i"), F.lit("registered").alias("base"), F.col("registered").alias("users")),
        F.struct(F.lit(2).alias("i"), F.lit("active").alias("base"), F.col("active").alias("users")),
        F.struct(F.lit(3).alias("i"), F.lit("paying").alias("base"), F.col("paying").alias("users")))).alias("r"))
    rows = rows.select("revenue", "r.*")
    prev = F.lag("users").over(Window.orderBy("i"))
    return rows.select("base", "users", C.safe_div(F.coalesce(F.col("revenue"), F.lit(0.0)), "users")
                       .alias("revenue_per_user"),
                       F.when(prev.isNotNull(), 100.0 * (1.0 - C.safe_div("users", prev))).alias("lost_pct"))


def order_values(orders: DataFrame) -> DataFrame:
    """One row per order: its month and summed line totals."""
    return orders.groupBy("order_id").agg(F.min("order_month").alias("order_month"),
                                          F.sum("total_price").alias("order_value"))


def average_order_value_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average and median order value, overall (per order) and per month (per line row)."""
    _, _, orders = load_clean(spark, base_dir)
    ov = order_values(orders)
    overall = ov.agg(F.sum("order_value").alias("gross_value"), F.count(F.lit(1)).alias("orders"))
    med_all = quantiles(ov, "order_value", [0.5]).select(F.col("value").alias("median_order"))
    overall = join_keys(overall, med_all, [], "left").select(
        F.lit(None).cast("date").alias("month"), "gross_value", "orders",
        C.safe_div("gross_value", "orders").alias("aov"), "median_order")
    monthly = orders.groupBy(F.col("order_month").alias("month")).agg(
        F.sum("total_price").alias("gross_value"), F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("_rows"))
    med_m = quantiles(ov.withColumnRenamed("order_month", "month"), "order_value", [0.5], ["month"]).select(
        "month", F.col("value").alias("median_order"))
    monthly = monthly.join(med_m, "month", "left").select(
        "month", "gross_value", "orders", C.safe_div("gross_value", "_rows").alias("aov"), "median_order")
    return overall.unionByName(monthly)


def activation_rate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users registered in the year with and without any event, as counts and shares (2 places)."""
    users, events, _ = load_clean(spark, base_dir)
    reg = registered_in(users).where(F.col("user_id") != LOAD_TEST_USER)
    flagged = mark(reg.select("user_id"), events.select("user_id"), ["user_id"], "is_active")
    per = flagged.groupBy(F.when(F.col("is_active"), "active").otherwise("inactive").alias("status")).agg(
        F.count(F.lit(1)).alias("users"))
    spine = reg.sparkSession.createDataFrame([("active",), ("inactive",)], "status string")
    per = spine.join(per, "status", "left").fillna({"users": 0})
    return with_share(per, "users", "pct")


def conversion_rates_report(spark: SparkSession, base_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Payer conversion from active and from registered users, overall and per month, with the gap."""
    users, events, orders = load_clean(spark, base_dir, year)
    reg = mark(registered_in(users, year).select("user_id", "cohort_month"), orders.select("user_id"),
               ["user_id"], "ever_paid")

    # every user counts in the months of their own rows and in the whole year, which has no month
    def per_month(rows: DataFrame, month: str) -> DataFrame:
        return rows.select("*", F.explode(F.array(F.col(month), F.lit(None).cast("date"))).alias("month")).groupBy("month")

    active = per_month(events.select("user_id", "event_month").distinct(), "event_month").agg(F.count_distinct("user_id").alias("active_users"))
    payers = per_month(orders.select("user_id", "order_month").distinct(), "order_month").agg(F.count_distinct("user_id").alias("payers"))
    registered = per_month(reg, "cohort_month").agg(F.count(F.lit(1)).alias("registered"), F.count_if("ever_paid").alias("registered_payers"))
    months = F.sequence(F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-01").cast("date"), F.expr("interval 1 month"))
    both = spark.range(1).select(F.explode(F.concat(F.array(F.lit(None).cast("date")), months)).alias("month"))
    for counts in (active, payers, registered):
        both = join_keys(both, counts, ["month"], "left")
    both = both.fillna({"active_users": 0, "payers": 0, "registered": 0, "registered_payers": 0})
    fa = C.pct("payers", "active_users", None)
    fr = C.pct("registered_payers", "registered", None)
    return both.select("month", "active_users", "payers", "registered", "registered_payers",
                       fa.alias("from_active_pct"), fr.alias("from_registered_pct"), (fa - fr).alias("gap_pts"))


# ---------------------------------------------------------------- cohorts and unit economics

def cohort_sizes_report(spark: SparkSession, base_dir: str) -> DataFrame:
    users = clean_users(read_table(spark, base_dir, "app_users"))
    return users.groupBy("cohort_month").agg(F.count_distinct("user_id").alias("users"))


def retention_weekly(users: DataFrame, events: DataFrame, weeks: int = 5, by: str = "cohort_month") -> DataFrame:
    """Percent of each group active on elapsed days 7(k-1)..7(k-1)+6, weeks 2..``weeks``.

    Groups are registration months by default (``by`` may be any user
    column, e.g. the acquisition channel).  Week 1 is fixed at 100.  Elapsed
    days are whole 24-hour days, floored.  Groups with no returners keep rows
    with 0.  ``is_observable`` tells whether every member's window had ended
    by the last event in the data.
    """
    cohort = users.where(F.col(by).isNotNull()).select("user_id", by, "registration_date")
    sizes = cohort.groupBy(by).agg(F.count(F.lit(1)).alias("_size"), F.max("registration_date").alias("_last_reg"))
    # the first and the last event of a user's day fall into the same weeks as all events between
    # them, so only these two meet the accounts
    ends = events.groupBy("user_id", F.to_date("event_time").alias("_day")).agg(
        F.array(F.min("event_time"), F.max("event_time")).alias("_ends"))
    joined = ends.select("user_id", F.explode("_ends").alias("event_time")).join(cohort, "user_id", "left")
    week = (F.floor(C.elapsed_days("registration_date", "event_time", "floor") / 7) + 1).cast("int")
    # a few rows: users active in each week, and under no week everything else, for the last event
    active = materialize(joined.select("user_id", by, "event_time", F.when(week.between(2, weeks), week).alias("week")).groupBy(by, "week").agg(
        F.count_distinct("user_id").alias("_active"), F.max("event_time").alias("_last_event")))
    last_event = active.agg(F.max("_last_event").alias("_last_event"))
    active = active.drop("_last_event")
    grid = sizes.select("*", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week"))
    grid = join_keys(grid, last_event, [])
    out = grid.join(active, [by, "week"], "left")
    users_col = F.when(F.col("week") == 1, F.col("_size")).otherwise(F.coalesce(F.col("_active"), F.lit(0)))
    window_end = F.timestamp_add("DAY", (F.col("week") - 1) * 7 + 6, F.col("_last_reg"))
    return out.select(
        by, F.col("week").cast("int").alias("week"), users_col.cast("long").alias("users"),
        F.when(F.col("week") == 1, F.lit(100.0)).otherwise(C.pct(users_col, "_size")).alias("retention_pct"),
        F.coalesce(window_end <= F.col("_last_event"), F.lit(False)).alias("is_observable"))


def retention_weekly_report(spark: SparkSession, base_dir: str) -> DataFrame:
    users, events, _ = load_clean(spark, base_dir)
    return retention_weekly(registered_in(users), events)


def retention_by_channel_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly retention of users registered in the year, per acquisition channel."""
    users, events, _ = load_clean(spark, base_dir)
    return retention_weekly(registered_in(users), events, by="acq_channel")


def repeat_purchase_rate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per first-order month: payers, payers with two or more distinct orders, and their share (2 places)."""
    _, _, orders = load_clean(spark, base_dir)
    per_user = orders.groupBy("user_id").agg(F.min("order_date").alias("_first"),
                                             F.count_distinct("order_id").alias("_orders"))
    per = per_user.groupBy(C.month_start("_first").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("payers"), F.count_if(F.col("_orders") >= 2).alias("repeat_payers"))
    return per.withColumn("repeat_pct", C.pct("repeat_payers", "payers"))


def months_between_starts(later, earlier):
    return (12 * (F.year(later) - F.year(earlier)) + F.month(later) - F.month(earlier)).cast("int")


def retention_monthly(users: DataFrame, events: DataFrame) -> DataFrame:
    """Percent of each registration month active in each later calendar month up to the last event month.

    The cell is NULL for a month in which the data has no events at all;
    cohorts with no returners still get every month, and one that registered
    after the last event its own month.
    """
    cohort = users.select("user_id", "cohort_month")
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("_size"))
    um = events.select("user_id", F.col("event_month").alias("month")).distinct()
    # a row per cohort and month; users of no cohort only show that the month has events
    active = materialize(um.join(cohort, "user_id", "left").groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("_active")))
    present = active.select("month").distinct().withColumn("_present", F.lit(True))
    last = active.agg(F.max("month").alias("_last"))
    grid = join_keys(sizes, last, []).select(
        "cohort_month", "_size", F.explode(F.sequence("cohort_month", F.greatest("_last", "cohort_month"), F.expr("interval 1 month"))).alias("month"))
    out = grid.join(active, ["cohort_month", "month"], "left").join(present, "month", "left")
    users_col = F.coalesce(F.col("_active"), F.lit(0)).cast("long")
    return out.select("cohort_month", months_between_starts("month", "cohort_month").alias("offset"),
                      users_col.alias("users"),
                      F.when(F.col("_present"), C.pct(users_col, "_size")).alias("retention_pct"))


def retention_monthly_report(spark: SparkSession, base_dir: str) -> DataFrame:
    users, events, _ = load_clean(spark, base_dir)
    return retention_monthly(registered_in(users), events)


def monthly_budget(budgets: DataFrame) -> DataFrame:
    return clean_budgets(budgets).groupBy(F.col("spend_month").alias("cohort_month")).agg(F.sum("budget").alias("budget"))


def cac_by_cohort(users: DataFrame, orders: DataFrame, budgets: DataFrame) -> DataFrame:
    """Monthly budget over ever-paying users registered that month; months lacking either side drop out."""
    payers = (users.join(orders.select("user_id").distinct(), "user_id", "left_semi")
              .groupBy("cohort_month").agg(F.count_distinct("user_id").alias("payers")))
    per = monthly_budget(budgets).join(payers, "cohort_month").withColumn("cac", F.col("budget") / F.col("payers"))
    avg = per.agg(F.avg("cac").alias("avg_cac"))
    return join_keys(per, avg, []).select("cohort_month", "budget", "payers", "cac", "avg_cac")


def cac_by_cohort_report(spark: SparkSession, base_dir: str) -> DataFrame:
    users, _, orders = load_clean(spark, base_dir)
    return cac_by_cohort(users, orders, read_table(spark, base_dir, "channel_budgets"))


def first_orders(orders: DataFrame) -> DataFrame:
    """Per paying user: first order time and its month (partial aggregation handles heavy buyers)."""
    return orders.groupBy("user_id").agg(F.min("order_date").alias("_first")).withColumn(
        "_cohort", C.month_start("_first"))


def revenue_by_age(orders: DataFrame, bucket_days: int = 30) -> tuple[DataFrame, DataFrame]:
    """(first order of each payer, revenue of each payer's orders with their age in 30-day steps from 1).

    Lines are summed per (payer, order time) before they meet the first order, so those of a
    heavy buyer are combined map-side instead of crossing the join one by one.
    """
    per_order = with_revenue(orders).groupBy("user_id", "order_date").agg(F.sum("revenue").alias("revenue"))
    firsts = first_orders(per_order)
    age = (F.floor(C.elapsed_days("_first", "order_date", "floor") / bucket_days) + 1).cast("int")
    return firsts, per_order.join(firsts, "user_id").select("user_id", "_cohort", age.alias("age"), "revenue")


def cumulative_ltv(orders: DataFrame, bucket_days: int = 30) -> DataFrame:
    """Cumulative commission revenue per payer by 30-day age since the first order, per first-order month.

    Age = floor(whole days since the first order / 30) + 1.  Every age from 1
    to the cohort's oldest is present; an overall row set has cohort NULL.
    """
    firsts, lines = revenue_by_age(orders, bucket_days)
    per_age = lines.groupBy("_cohort", "age").agg(F.sum("revenue").alias("_rev"))
    payers = firsts.groupBy("_cohort").agg(F.count(F.lit(1)).alias("payers"))
    overall_age = per_age.groupBy("age").agg(F.sum("_rev").alias("_rev")).withColumn(
        "_cohort", F.lit(None).cast("date"))
    overall_payers = payers.agg(F.sum("payers").alias("payers")).withColumn("_cohort", F.lit(None).cast("date"))
    per_age = per_age.unionByName(overall_age)
    payers = payers.unionByName(overall_payers.select("_cohort", "payers"))
    max_age = per_age.groupBy("_cohort").agg(F.max("age").alias("_max"))
    grid = join_keys(payers, max_age, ["_cohort"]).select(
        "_cohort", "payers", F.explode(F.sequence(F.lit(1), F.col("_max"))).alias("age"))
    filled = join_keys(grid, per_age, ["_cohort", "age"], "left")
    w = Window.partitionBy("_cohort").orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = F.sum(F.coalesce(F.col("_rev"), F.lit(0.0))).over(w)
    return filled.select(F.col("_cohort").alias("cohort_month"), F.col("age").cast("int").alias("age"),
                         F.col("payers").cast("long").alias("payers"), (cum / F.col("payers")).alias("cumulative_ltv"))


def cumulative_ltv_report(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, orders = load_clean(spark, base_dir)
    return cumulative_ltv(orders)



def cohort_ltv_matrix(users: DataFrame, orders: DataFrame, budgets: DataFrame, year: int = REPORT_YEAR,
                      bucket_days: int = 30) -> DataFrame:
    """Cumulative revenue by registration month and 30-day age since registration, next to that month's CAC.

    The cohort is every account registered in ``year``; age = floor(whole
    days from registration to the order / 30) + 1, with an order stamped
    before its registration counted at age 1.  Each cohort gets every age
    from 1 to its oldest order (age 1 alone when nobody paid).  ``payers``
    are the cohort's accounts with an order in the year, the same base as
    the acquisition cost, so ``ltv_per_payer / cac`` compares like with like.
    """
    cohort = registered_in(users, year).select("user_id", "registration_date", "cohort_month")
    # order lines summed per (account, order time) map-side before they meet the accounts
    per_order = with_revenue(orders).groupBy("user_id", "order_date").agg(F.sum("revenue").alias("revenue"))
    lines = per_order.join(cohort, "user_id")
    days = F.greatest(C.elapsed_days("registration_date", "order_date", "floor"), F.lit(0))
    per_age = lines.groupBy("cohort_month", (F.floor(days / bucket_days) + 1).cast("int").alias("age")).agg(
        F.sum("revenue").alias("_rev"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    payers = lines.select("cohort_month", "user_id").distinct().groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("payers"))
    max_age = per_age.groupBy("cohort_month").agg(F.max("age").alias("_max"))
    heads = join_keys(join_keys(join_keys(sizes, payers, ["cohort_month"], "left"), max_age, ["cohort_month"], "left"),
                      monthly_budget(budgets), ["cohort_month"], "left")
    grid = heads.select("cohort_month", "cohort_users", F.coalesce("payers", F.lit(0)).alias("payers"), "budget",
                        F.explode(F.sequence(F.lit(1), F.coalesce("_max", F.lit(1)))).alias("age"))
    filled = join_keys(grid, per_age, ["cohort_month", "age"], "left")
    w = Window.partitionBy("cohort_month").orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = F.sum(F.coalesce(F.col("_rev"), F.lit(0.0))).over(w)
    out = filled.select("cohort_month", F.col("age").cast("int").alias("age"),
                        F.col("cohort_users").cast("long").alias("cohort_users"),
                        F.col("payers").cast("long").alias("payers"), "budget",
                        C.safe_div("budget", "payers").alias("cac"), cum.alias("cumulative_revenue"))
    ltv_payer = C.safe_div("cumulative_revenue", "payers")
    return out.select("*", C.safe_div("cumulative_revenue", "cohort_users").alias("ltv_per_user"),
                      ltv_payer.alias("ltv_per_payer"), C.safe_div(ltv_payer, "cac").alias("ltv_cac"))


def cohort_ltv_matrix_report(spark: SparkSession, base_dir: str) -> DataFrame:
    users, _, orders = load_clean(spark, base_dir)
    return cohort_ltv_matrix(users, orders, read_table(spark, base_dir, "channel_budgets"))

def payer_ltv(orders: DataFrame) -> DataFrame:
    """One row: total commission revenue / distinct payers."""
    return with_revenue(orders).agg(C.safe_div(F.sum("revenue"), F.count_distinct("user_id")).alias("ltv"))


def marketing_roi_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """LTV/CAC and ROI per registration month and overall (overall uses the mean monthly CAC)."""
    users, _, orders = load_clean(spark, base_dir)
    cac = cac_by_cohort(users, orders, read_table(spark, base_dir, "channel_budgets"))
    monthly = cac.select("cohort_month", "cac")
    overall = cac.agg(F.avg("cac").alias("cac")).select(F.lit(None).cast("date").alias("cohort_month"), "cac")
    rows = join_keys(monthly.unionByName(overall), payer_ltv(orders), [])
    return rows.select("cohort_month", "cac", "ltv", C.safe_div("ltv", "cac").alias("ltv_cac"),
                       C.safe_div(100.0 * (F.col("ltv") - F.col("cac")), "cac").alias("roi_pct"))


def payback_period_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """First 30-day age at which a first-order cohort's cumulative LTV reaches the average CAC."""
    users, _, orders = load_clean(spark, base_dir)
    cac = cac_by_cohort(users, orders, read_table(spark, base_dir, "channel_budgets"))
    threshold = cac.agg(F.avg("cac").alias("threshold"))
    curves = join_keys(cumulative_ltv(orders), threshold, [])
    return curves.groupBy("cohort_month").agg(
        F.first("threshold").alias("threshold"),
        F.min(F.when(F.col("cumulative_ltv") >= F.col("threshold"), F.col("age"))).cast("int").alias("payback_age"))


def channel_payback(users: DataFrame, orders: DataFrame, budgets: DataFrame) -> DataFrame:
    """Channels ranked by the 30-day age at which revenue per payer reaches what a payer cost.

    first_pct and recovered_pct are the shares of that cost earned by age 1 and by the last age.
    A channel without payers or without a budget has no cost and no rank.
    """
    known = users.where(F.col("acq_channel").isNotNull() & (F.col("user_id") != LOAD_TEST_USER)).select("user_id", "acq_channel")
    firsts, lines = revenue_by_age(orders)
    payers = mark(known, firsts.select("user_id"), ["user_id"], "_pays").groupBy("acq_channel").agg(F.count_if("_pays").alias("payers"))
    budget = clean_budgets(budgets).where(F.col("acq_channel").isNotNull()).groupBy("acq_channel").agg(F.sum("budget").alias("budget"))
    channels = payers.join(budget, "acq_channel", "full").select(
        "acq_channel", F.coalesce("payers", F.lit(0)).alias("payers"), C.safe_div("budget", "payers").alias("cac"))
    per_age = lines.join(known, "user_id").groupBy("acq_channel", "age").agg(F.sum("revenue").alias("_rev"))
    so_far = F.sum("_rev").over(Window.partitionBy("acq_channel").orderBy("age"))
    curve = per_age.withColumn("_sum", so_far).join(channels, "acq_channel").withColumn("_ltv", F.col("_sum") / F.col("payers"))
    per = curve.groupBy("acq_channel").agg(
        F.min(F.when(F.col("_ltv") >= F.col("cac"), F.col("age"))).alias("payback_age"),
        F.max(F.when(F.col("age") == 1, F.col("_ltv"))).alias("_first"), F.max_by("_ltv", "age").alias("_last"))
    share = {name: C.safe_div(100.0 * F.col(c), "cac") for name, c in (("first_pct", "_first"), ("recovered_pct", "_last"))}
    out = channels.join(per, "acq_channel", "left").withColumns(share)
    order = Window.partitionBy(F.col("cac").isNull()).orderBy(
        F.asc_nulls_last("payback_age"), F.desc_nulls_last("recovered_pct"), "acq_channel")
    return out.select("acq_channel", F.col("payers").cast("long").alias("payers"), "cac", "first_pct", "recovered_pct", "payback_age",
                      F.when(F.col("cac").isNotNull(), F.row_number().over(order)).alias("payback_rank"))


def channel_payback_report(spark: SparkSession, base_dir: str) -> DataFrame:
    users, _, orders = load_clean(spark, base_dir)
    return channel_payback(users, orders, read_table(spark, base_dir, "channel_budgets"))


def marketing_unit_economics_report(spark: SparkSession, base_dir: str, horizon: int = 12) -> DataFrame:
    """Per registration month: payers, budget, CAC, global payer LTV, ROI and payback month (ages 1-12)."""
    users, _, orders = load_clean(spark, base_dir)
    cac = cac_by_cohort(users, orders, read_table(spark, base_dir, "channel_budgets"))
    curves = cumulative_ltv(orders).where(F.col("cohort_month").isNotNull() & (F.col("age") <= horizon))
    with_avg = curves.join(cac.select("cohort_month", "avg_cac"), "cohort_month")
    payback = with_avg.groupBy("cohort_month").agg(
        F.min(F.when(F.col("cumulative_ltv") >= F.col("avg_cac"), F.col("age"))).cast("int").alias("payback_month"))
    rows = join_keys(cac, payer_ltv(orders), []).join(payback, "cohort_month", "left")
    return rows.select("cohort_month", "payers", "budget", "cac", "ltv",
                       C.safe_div(100.0 * (F.col("ltv") - F.col("cac")), "cac").alias("roi_pct"), "payback_month")


# ---------------------------------------------------------------- funnels

def _funnel_flags(events: DataFrame, keys: list[str]) -> DataFrame:
    return events.groupBy(*keys).agg(
        *[F.max(F.col("event_type") == e).alias(f"_{e}") for e in FUNNEL_EVENTS])


def funnel_reach(users: DataFrame, events: DataFrame, orders: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Independent distinct users at each step: registered, the four funnel events, buyers."""
    flags = _funnel_flags(events.where(F.col("event_type").isin(FUNNEL_EVENTS)), ["user_id"])
    ev_counts = flags.agg(*[F.count_if(f"_{e}").alias(e) for e in FUNNEL_EVENTS])
    reg = registered_in(users, year).agg(F.count_distinct("user_id").alias("registered"))
    buyers = orders.agg(F.count_distinct("user_id").alias("purchase"))
    one = join_keys(join_keys(reg, ev_counts, []), buyers, [])
    names = ["registered"] + FUNNEL_EVENTS + ["purchase"]
    rows = unpivot_columns(one, [], names, "step", "users", cast="long")
    rows = rows.withColumn("step_no", F.array_position(F.array(*[F.lit(n) for n in names]), F.col("step")).cast("int"))
    return step_conversions(rows).select("step_no", "step", "users", "pct_of_previous", "pct_of_first")


def funnel_reach_report(spark: SparkSession, base_dir: str) -> DataFrame:
    users, events, orders = load_clean(spark, base_dir)
    return funnel_reach(users, events, orders)


def funnel_depth_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users whose furthest funnel step reaches each step; buyers among funnel users as step 5."""
    _, events, orders = load_clean(spark, base_dir)
    order_map = F.create_map(*[x for i, e in enumerate(FUNNEL_EVENTS, 1) for x in (F.lit(e), F.lit(i))])
    depth = (events.where(F.col("event_type").isin(FUNNEL_EVENTS))
             .groupBy("user_id").agg(F.max(F.element_at(order_map, F.col("event_type"))).alias("depth")))
    depth = mark(depth, orders.select("user_id"), ["user_id"], "_buyer")
    one = depth.agg(*[F.count_if(F.col("depth") >= i).alias(e) for i, e in enumerate(FUNNEL_EVENTS, 1)],
                    F.count_if("_buyer").alias("purchase"))
    names = FUNNEL_EVENTS + ["purchase"]
    rows = unpivot_columns(one, [], names, "step", "users", cast="long")
    rows = rows.withColumn("step_no", F.array_position(F.array(*[F.lit(n) for n in names]), F.col("step")).cast("int"))
    return step_conversions(rows).select("step_no", "step", "users", "pct_of_previous", "pct_of_first")


def active_user_funnel(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Two funnels from active users: who does each step at all (reach), and who gets at least that far (depth)."""
    flags = mark(_funnel_flags(events, ["user_id"]), orders.select("user_id"), ["user_id"], "_buyer")
    did = [F.col(f"_{e}") for e in FUNNEL_EVENTS]
    far = [F.greatest(*did[i:], F.lit(False)) for i in range(len(did))]
    names = ["active", *FUNNEL_EVENTS, "purchase"]
    reach = flags.agg(F.count(F.lit(1)).alias("active"), *[F.count_if(c).alias(e) for c, e in zip(did, FUNNEL_EVENTS)])
    reach = join_keys(reach, orders.agg(F.count_distinct("user_id").alias("purchase")), [])
    depth = flags.agg(F.count(F.lit(1)).alias("active"), *[F.count_if(c).alias(e) for c, e in zip(far, FUNNEL_EVENTS)],
                      F.count_if(F.col("_buyer") & far[0]).alias("purchase"))
    wide = reach.select(F.lit("reach").alias("funnel"), *names).unionByName(depth.select(F.lit("depth").alias("funnel"), *names))
    rows = unpivot_columns(wide, ["funnel"], names, "step", "users", cast="long")
    rows = rows.withColumn("step_no", F.array_position(F.array(*[F.lit(n) for n in names]), F.col("step")).cast("int"))
    first = F.col("step_no") == 1
    return step_conversions(rows, ["funnel"]).select(
        "funnel", "step_no", "step", "users", "pct_of_previous",
        F.when(first, 100.0).otherwise(F.col("pct_of_first")).alias("pct_of_first"))


def active_user_funnel_report(spark: SparkSession, base_dir: str) -> DataFrame:
    _, events, orders = load_clean(spark, base_dir)
    return active_user_funnel(events, orders)


def sessions(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Visits: a user's events, each at most ``gap_minutes`` after the one before, with the furthest funnel step.

    Visits are first cut within each day, so a very active user is spread over many groups;
    only those few rows are then joined across midnight.
    """
    steps = F.create_map(*[x for i, e in enumerate(FUNNEL_EVENTS, 1) for x in (F.lit(e), F.lit(i))])
    step = F.coalesce(F.try_element_at(steps, F.col("event_type")), F.lit(0))
    daily = events.select("user_id", "event_time", step.alias("_step"), F.to_date("event_time").alias("_day")).groupBy(
        "user_id", "_day", F.session_window("event_time", f"{gap_minutes} minutes")).agg(
        F.min("event_time").alias("_start"), F.max("event_time").alias("_end"), F.count(F.lit(1)).alias("_events"), F.max("_step").alias("_depth"))
    per_user = Window.partitionBy("user_id").orderBy("_start")
    pause = F.col("_start") > F.timestamp_add("MINUTE", F.lit(gap_minutes), F.lag("_end").over(per_user))
    numbered = daily.withColumn("_new", F.coalesce(pause, F.lit(True)).cast("int")).withColumn("_visit", F.sum("_new").over(per_user))
    return numbered.groupBy("user_id", "_visit").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
        F.sum("_events").alias("events"), F.max("_depth").alias("depth")).drop("_visit")


def app_sessions_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the visits of the year as a table and return it read back."""
    return write_table(sessions(load_events(spark, base_dir)), dataset_slot(spark, "app_sessions", base_dir))


def funnel_by_segment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reach funnel per acquisition channel and region (base: registered) and per device (base: active).

    As in the overall reach funnel every step counts independently: for a
    channel or region, users of that segment with each funnel event, and its
    buyers; for a device, users active on it, those with each funnel event
    on it, and buyers among its users.
    """
    users, _, orders = load_clean(spark, base_dir)
    events = load_events(spark, base_dir)
    buyers = orders.select("user_id")
    flag_cols = [f"_{e}" for e in FUNNEL_EVENTS]
    # one pass over the event log: funnel flags per (user, device); the per-user flags and the
    # device rows below are both small derivations of it, so the log is shuffled once
    per_device = _funnel_flags(events, ["user_id", "device"])
    per_user = per_device.groupBy("user_id").agg(*[F.max(c).alias(c) for c in flag_cols])
    seg_users = unpivot_columns(users.select("user_id", "registration_date", "acq_channel", "region"),
                                ["user_id", "registration_date"], ["acq_channel", "region"], "dimension", "segment")
    seg_users = seg_users.where(F.col("segment").isNotNull())
    flagged = mark(seg_users.join(per_user, "user_id", "left"), buyers, ["user_id"], "_purchase")
    by_user_seg = flagged.groupBy("dimension", "segment").agg(
        F.count_if(C.year_range("registration_date", REPORT_YEAR)).alias("base"),
        *[F.count_if(f"_{e}").alias(e) for e in FUNNEL_EVENTS], F.count_if("_purchase").alias("purchase")
    ).withColumn("_base_name", F.lit("registered"))

    dev_rows = mark(per_device.where(F.col("device").isNotNull()).withColumnRenamed("device", "segment"),
                    buyers, ["user_id"], "_purchase")
    by_device = dev_rows.groupBy("segment").agg(
        F.count(F.lit(1)).alias("base"), *[F.count_if(f"_{e}").alias(e) for e in FUNNEL_EVENTS],
        F.count_if("_purchase").alias("purchase")).select(
        F.lit("device").alias("dimension"), "*").withColumn("_base_name", F.lit("active"))
    wide = by_user_seg.unionByName(by_device)
    names = ["base"] + FUNNEL_EVENTS + ["purchase"]
    rows = unpivot_columns(wide, ["dimension", "segment", "_base_name"], names, "step", "users", cast="long")
    rows = rows.withColumn("step_no", F.array_position(F.array(*[F.lit(n) for n in names]), F.col("step")).cast("int"))
    rows = rows.withColumn("step", F.when(F.col("step") == "base", F.col("_base_name")).otherwise(F.col("step")))
    return step_conversions(rows, ["dimension", "segment"]).select(
        "dimension", "segment", "step_no", "step", "users", "pct_of_previous", "pct_of_first")


# ---------------------------------------------------------------- segments

def user_summary(users: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per account (load-test account excluded) with activity, paying flags and order totals.

    Events and orders are reduced per user before joining, so each join is
    one-to-one and the event log is never multiplied.
    """
    u = users.where(F.col("user_id") != LOAD_TEST_USER).select("user_id", "acq_channel", "region", "buyer_segment")
    per_user = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_rows"), F.count_distinct("order_id").alias("orders"),
        F.sum("total_price").alias("gross_value"))
    out = mark(u, events.select("user_id"), ["user_id"], "is_active").join(per_user, "user_id", "left")
    return out.select(
        "user_id", "acq_channel", "region", "buyer_segment", "is_active",
        F.col("order_rows").isNotNull().alias("is_paying"),
        F.coalesce("order_rows", F.lit(0)).cast("long").alias("order_rows"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("gross_value", F.lit(0.0)).alias("gross_value"),
        (F.coalesce("gross_value", F.lit(0.0)) * F.lit(COMMISSION)).alias("revenue"))


def user_summary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    users, events, orders = load_clean(spark, base_dir)
    return user_summary(users, events, orders)


def segment_scorecard(summary: DataFrame, dimensions=("acq_channel", "region", "buyer_segment")) -> DataFrame:
    """Registered, active and paying users, activation, both conversions, AOV and ARPU per segment."""
    long = unpivot_columns(summary, ["user_id", "is_active", "is_paying", "orders", "gross_value", "revenue"],
                           list(dimensions), "dimension", "segment").where(F.col("segment").isNotNull())
    agg = long.groupBy("dimension", "segment").agg(
        F.count(F.lit(1)).alias("registered"), F.count_if("is_active").alias("active"),
        F.count_if("is_paying").alias("paying"), F.count_if(F.col("is_paying") & F.col("is_active")).alias("_pa"),
        F.sum("gross_value").alias("_gross"), F.sum("orders").alias("_orders"), F.sum("revenue").alias("_rev"))
    return agg.select(
        "dimension", "segment", "registered", "active", "paying",
        C.pct("active", "registered", None).alias("activation_pct"),
        C.pct("paying", "registered", None).alias("conv_registered_pct"),
        C.pct("_pa", "active", None).alias("conv_active_pct"),
        C.safe_div("_gross", "_orders").alias("aov"), C.safe_div("_rev", "registered").alias("arpu"))


def segment_scorecard_report(spark: SparkSession, base_dir: str) -> DataFrame:
    users, events, orders = load_clean(spark, base_dir)
    return segment_scorecard(user_summary(users, events, orders))


def cac_by_channel_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-period budget per channel over its paying users, against the global ARPPU."""
    users, events, orders = load_clean(spark, base_dir)
    summary = user_summary(users, events, orders)
    budget = clean_budgets(read_table(spark, base_dir, "channel_budgets")).groupBy("acq_channel").agg(
        F.sum("budget").alias("budget"))
    payers = summary.where(F.col("acq_channel").isNotNull()).groupBy("acq_channel").agg(
        F.count_if("is_paying").alias("payers"))
    arppu = summary.agg((F.sum("revenue") / F.count_if("is_paying")).alias("arppu"))
    rows = join_keys(join_keys(budget, payers, ["acq_channel"], "full"), arppu, [])
    rows = rows.withColumn("payers", F.coalesce("payers", F.lit(0)).cast("long"))
    cac = C.safe_div("budget", "payers")
    return rows.select("acq_channel", "budget", "payers", cac.alias("cac"), "arppu",
                       C.safe_div(cac, "arppu").alias("cac_over_arppu"))


def first_devices(events: DataFrame) -> DataFrame:
    """The device of each user's earliest event that names one, ties by event id."""
    return events.where(F.col("device").isNotNull()).groupBy("user_id").agg(
        F.min_by("device", F.struct("event_time", "event_id")).alias("device"))


def first_touch_scorecard_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score devices by each user's first device (earliest event with a device, ties by event id)."""
    users, events, orders = load_clean(spark, base_dir)
    summary = user_summary(users, events, orders)
    joined = first_devices(load_events(spark, base_dir)).join(summary.select("user_id", "is_paying", "orders", "gross_value", "revenue"), "user_id")
    per = joined.groupBy("device").agg(
        F.count(F.lit(1)).alias("users"), F.count_if("is_paying").alias("paying"),
        F.sum("orders").alias("_orders"), F.sum("gross_value").alias("_gross"), F.sum("revenue").alias("_rev"))
    per = with_share(per, "users", "share_pct")
    return per.select("device", "users", "share_pct", "paying", C.pct("paying", "users", None).alias("conversion_pct"),
                      C.safe_div("_gross", "_orders").alias("aov"), C.safe_div("_rev", "users").alias("arpu"))


def category_scorecard_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, value, revenue, AOV, revenue share and rank per product category."""
    _, _, orders = load_clean(spark, base_dir)
    per = orders.where(F.col("category_name").isNotNull()).groupBy("category_name").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("total_price").alias("gross_value"))
    per = per.withColumn("revenue", F.col("gross_value") * F.lit(COMMISSION))
    per = with_share(per, "revenue", "revenue_share_pct", digits=None)
    rank = F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("category_name"))).cast("int")
    return per.select("category_name", "orders", "gross_value", "revenue",
                      C.safe_div("gross_value", "orders").alias("aov"), "revenue_share_pct", rank.alias("rank"))


def top_products_report(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with most revenue and the ``k`` with most distinct buyers."""
    _, _, orders = load_clean(spark, base_dir)
    per = with_revenue(orders).groupBy("product_id").agg(
        F.first("product_name", ignorenulls=True).alias("product_name"),
        F.sum("revenue").alias("revenue"), F.count_distinct("user_id").alias("buyers"))
    by_rev = top_k(per, [F.desc("revenue"), F.asc("product_id")], k).withColumn("measure", F.lit("revenue"))
    by_buy = top_k(per, [F.desc("buyers"), F.asc("product_id")], k).withColumn("measure", F.lit("buyers"))
    cols = ["measure", "rank", "product_id", "product_name", "revenue", "buyers"]
    return by_rev.select(*cols).unionByName(by_buy.select(*cols))
