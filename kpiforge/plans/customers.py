"""What customers of the marketplace app do next: likely buyers, baskets, carts left behind, unpaid checkouts, and what moves revenue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions import columns as C
from kpiforge.functions.distributions import chi_square_sf
from kpiforge.operators.joins import mark
from kpiforge.operators.reshape import unpivot_columns
from kpiforge.operators.scorecard import fit_scorecard, log_band, with_score
from kpiforge.plans import marketplace as M
from kpiforge.session import dataset_slot
from kpiforge.sources import read_table, write_table

PROPENSITY_CUTOFF, PROPENSITY_DAYS = "2024-10-01", 90
#: Earlier days at which past users are looked at to learn from, counted back from the last one whose outcome is known.
LESSONS, LESSON_STEP = 4, 30
PROPENSITY_ATTRIBUTES = ["age_band", "idle_band", "active_band", "cart_band", "checkout_band", "acq_channel", "region", "buyer_segment", "gender"]
#: Products of one order that are paired at a time; larger orders are dealt into several blocks.
BASKET_BLOCK = 256
CARTS_AS_OF = "2024-12-01"
PAYMENT_HOURS = 24


def _time(value: str | dt.date) -> F.Column:
    return F.lit(f"{value} 00:00:00").cast("timestamp_ntz")


# ---------------------------------------------------------------- likely buyers

def prospects(users: DataFrame, events: DataFrame, purchases: DataFrame, days: list[dt.date], horizon: int) -> DataFrame:
    """Active users without a purchase, as they stood on each given day, and whether they bought within ``horizon`` days.

    All attributes come from rows dated before the day.  The event log is reduced to one row per
    user and date before it meets the days.
    """
    dates = events.where(F.col("event_time") < _time(max(days))).groupBy("user_id", F.to_date("event_time").alias("date")).agg(
        F.max((F.col("event_type") == "add_to_cart").cast("int")).alias("cart"), F.max(F.col("event_type").startswith("checkout").cast("int")).alias("checkout"))
    seen = dates.withColumn("day", F.explode(F.array(*[F.lit(d) for d in days]))).where("date < day").groupBy("user_id", "day").agg(
        F.max("date").alias("last"), F.count("*").alias("dates"), F.sum("cart").alias("carts"), F.sum("checkout").alias("checkouts"))
    first_buy = purchases.groupBy("user_id").agg(F.min("order_date").alias("first_buy"))
    rows = seen.join(users.where(F.col("user_id") != M.LOAD_TEST_USER), "user_id").join(first_buy, "user_id", "left")
    day = F.col("day").cast("timestamp_ntz")
    rows = rows.where((F.col("registration_date") < day) & (F.col("first_buy").isNull() | (F.col("first_buy") >= day)))
    return rows.select("user_id", "day", F.coalesce(F.col("first_buy") < F.date_add("day", horizon).cast("timestamp_ntz"), F.lit(False)).alias("bought"),
                       log_band(F.datediff("day", "registration_date")).alias("age_band"), log_band(F.datediff("day", "last")).alias("idle_band"),
                       log_band("dates").alias("active_band"), log_band("carts").alias("cart_band"), log_band("checkouts").alias("checkout_band"),
                       "acq_channel", "region", "buyer_segment", "gender")


def purchase_propensity_report(spark: SparkSession, base_dir: str, cutoff: str = PROPENSITY_CUTOFF, horizon: int = PROPENSITY_DAYS) -> DataFrame:
    """How likely each active user who has not bought yet is to buy within ``horizon`` days, for marketing to address the likeliest first.

    A scorecard learns from users as they stood on earlier days whose outcome was known at the
    cutoff; nothing dated later changes a score.  ``bought`` says what happened, to judge the scores.
    """
    end = dt.date.fromisoformat(cutoff)
    past = [end - dt.timedelta(days=horizon + LESSON_STEP * i) for i in range(LESSONS)]
    users = M.clean_users(read_table(spark, base_dir, "app_users"))
    events = M.activity(read_table(spark, base_dir, "app_events"))
    purchases = read_table(spark, base_dir, "purchases").where(C.year_range("order_date", M.REPORT_YEAR))
    card = fit_scorecard(prospects(users, events, purchases, past, horizon), "bought", PROPENSITY_ATTRIBUTES)
    return with_score(prospects(users, events, purchases, [end], horizon), card, PROPENSITY_ATTRIBUTES).select("user_id", "score", "bought")


# ---------------------------------------------------------------- baskets

def product_pairs(baskets: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """In how many orders each two products stand together: product_a < product_b, orders.

    ``baskets`` has one row per order and product.  The products of an order are dealt into blocks
    and every two blocks are paired on their own, so one huge order spreads over many tasks.
    """
    sizes = baskets.groupBy("order_id").agg(F.count("*").alias("size")).where("size > 1")
    dealt = baskets.join(sizes, "order_id").withColumn("blocks", F.ceil(F.col("size") / block)).withColumn("own", F.pmod(F.xxhash64("product_id"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    a = dealt.select("order_id", F.col("own").alias("block_a"), F.col("other").alias("block_b"), F.col("product_id").alias("product_a"))
    b = dealt.select("order_id", F.col("other").alias("block_a"), F.col("own").alias("block_b"), F.col("product_id").alias("product_b"))
    return a.join(b, ["order_id", "block_a", "block_b"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))


def bought_together(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every pair of products with a common order, its share of either product's orders, and its lift over chance."""
    baskets = purchases.select("order_id", "product_id").distinct()
    pairs = product_pairs(baskets)
    each = baskets.groupBy("product_id").agg(F.count("*").alias("n")).join(catalog.select("product_id", "product_name"), "product_id", "left")
    for side in "ab":
        pairs = pairs.join(each.toDF(f"product_{side}", f"n_{side}", f"name_{side}"), f"product_{side}")
    rows = pairs.join(F.broadcast(baskets.agg(F.count_distinct("order_id").alias("all"))))  # one row
    return rows.select("product_a", "product_b", "name_a", "name_b", "orders", (100.0 * F.col("orders") / F.col("n_a")).alias("share_a_pct"),
                       (100.0 * F.col("orders") / F.col("n_b")).alias("share_b_pct"), (F.col("orders") / F.col("n_a") * F.col("all") / F.col("n_b")).alias("lift"))


def bought_together_report(spark: SparkSession, base_dir: str, year: int = M.REPORT_YEAR) -> DataFrame:
    """Products that were bought in the same order of a year, as a base for cross-selling."""
    return bought_together(read_table(spark, base_dir, "purchases").where(C.year_range("order_date", year)), read_table(spark, base_dir, "catalog"))


# ---------------------------------------------------------------- segments

def segment_conversion_test(rows: DataFrame, dimensions: list[str], alpha: float = 0.05) -> DataFrame:
    """Chi-square test of independence between segment and buying, for each dimension.

    ``rows`` has one row per user and dimension: dimension, segment, is_paying.  NULL segments are
    left out.  Without a second segment, or if nobody or everybody bought, nothing is tested.
    """
    per = rows.where(F.col("segment").isNotNull()).groupBy("dimension", "segment").agg(F.count("*").alias("n"), F.count_if("is_paying").alias("x"))
    whole = per.groupBy("dimension").agg(F.count("*").alias("segments"), F.sum("n").alias("users"), F.sum("x").alias("payers"))
    # payers and non-payers of a segment are equally far from what is expected
    share = F.col("payers") / F.col("users")
    distance = F.try_divide(F.pow(F.col("x") - F.col("n") * share, F.lit(2)), F.col("n") * share * (1 - share))
    chi2 = per.join(whole, "dimension").groupBy("dimension").agg(F.sum(distance).alias("_chi2"))
    spine = rows.sparkSession.createDataFrame([(d,) for d in dimensions], "dimension string")
    out = spine.join(whole, "dimension", "left").join(chi2, "dimension", "left").fillna({"segments": 0, "users": 0, "payers": 0})
    tested = (F.col("segments") > 1) & (F.col("payers") > 0) & (F.col("payers") < F.col("users"))
    out = out.withColumn("chi2", F.when(tested, F.col("_chi2"))).withColumn("df", F.when(tested, F.col("segments") - 1))
    out = out.withColumn("p_value", chi_square_sf("chi2", "df"))
    return out.select("dimension", "segments", "users", "payers", "chi2", "df", "p_value", (F.col("p_value") < alpha).alias("significant"))


def segment_conversion_test_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether channel, region, buyer segment or first device is linked to buying at all."""
    users = M.clean_users(read_table(spark, base_dir, "app_users")).where(F.col("user_id") != M.LOAD_TEST_USER)
    orders = read_table(spark, base_dir, "purchases").where(C.year_range("order_date", M.REPORT_YEAR))
    paying = mark(users.select("user_id", "acq_channel", "region", "buyer_segment"), orders, ["user_id"], "is_paying")
    paying = paying.join(M.first_devices(M.load_events(spark, base_dir)), "user_id", "left")
    dimensions = ["acq_channel", "region", "buyer_segment", "device"]
    return segment_conversion_test(unpivot_columns(paying, ["user_id", "is_paying"], dimensions, "dimension", "segment"), dimensions)


# ---------------------------------------------------------------- carts and checkouts

def abandoned_carts(events: DataFrame, purchases: DataFrame, catalog: DataFrame, as_of: str) -> DataFrame:
    """Products still in users' carts at a moment, since when, and how far the user got from then on.

    A product is out of the cart with its last removal or purchase and back in with the next addition.
    Repeated deliveries change nothing, because only earliest and latest times are used.
    """
    now = _time(as_of)
    events = events.where(F.col("event_time") < now)
    out = events.where("event_type = 'remove_from_cart'").select("user_id", "product_id", F.col("event_time").alias("at")).unionByName(
        purchases.where(F.col("order_date") < now).select("user_id", "product_id", F.col("order_date").alias("at")))
    out = out.groupBy("user_id", "product_id").agg(F.max("at").alias("out_at"))
    added = events.where("event_type = 'add_to_cart' AND product_id IS NOT NULL").select("user_id", "product_id", "event_time").distinct()
    waiting = added.join(out, ["user_id", "product_id"], "left").where("out_at IS NULL OR event_time > out_at")
    waiting = waiting.groupBy("user_id", "product_id").agg(F.min("event_time").alias("added_at"))
    steps = events.where("event_type IN ('checkout_start', 'checkout_complete')").groupBy("user_id").agg(
        *[F.max(F.when(F.col("event_type") == step, F.col("event_time"))).alias(step) for step in ("checkout_start", "checkout_complete")])
    rows = waiting.join(steps, "user_id", "left").join(catalog.select("product_id", "product_name"), "product_id", "left")
    reached = F.when(F.col("checkout_complete") >= F.col("added_at"), "checkout_complete").when(F.col("checkout_start") >= F.col("added_at"), "checkout_start").otherwise("cart")
    return rows.select("user_id", "product_id", "product_name", "added_at", C.elapsed_days("added_at", now).alias("days_waiting"), reached.alias("reached"))


def abandoned_carts_table(spark: SparkSession, base_dir: str, as_of: str = CARTS_AS_OF) -> DataFrame:
    """Write the products left in carts, to remind their users, and return the table read back."""
    events = M.year_of_events(read_table(spark, base_dir, "app_events")).select("user_id", "event_time", "event_type", "product_id")
    purchases = read_table(spark, base_dir, "purchases").where(C.year_range("order_date", M.REPORT_YEAR))
    return write_table(abandoned_carts(events, purchases, read_table(spark, base_dir, "catalog"), as_of), dataset_slot(spark, "abandoned_carts", base_dir))


def paid_completions(completions: DataFrame, purchases: DataFrame, hours: int) -> DataFrame:
    """Distinct user_id and event_time of the completed checkouts that a purchase followed in time.

    A purchase pays for the user's last completion at or before it, if less than ``hours`` have
    passed.  Users' histories are cut into stretches of that length, so a busy user spreads out;
    completions are also put into the next stretch, where purchases may still look for them.
    """
    stretch = F.floor(C.elapsed_micros(_time("1970-01-01"), "at") / (hours * 3_600_000_000))
    done = completions.select("user_id", F.col("event_time").alias("at")).distinct().withColumn("stretch", F.explode(F.array(stretch, stretch + 1)))
    bought = purchases.select("user_id", F.col("order_date").alias("at")).distinct().withColumn("stretch", stretch)
    rows = done.withColumn("done_at", F.col("at")).unionByName(bought, allowMissingColumns=True)
    order = Window.partitionBy("user_id", "stretch").orderBy("at", F.col("done_at").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = rows.withColumn("last", F.last("done_at", ignorenulls=True).over(order)).where("done_at IS NULL")
    return last.where(C.elapsed_micros("last", "at") < hours * 3_600_000_000).select("user_id", F.col("last").alias("event_time")).distinct()


def unpaid_checkouts_report(spark: SparkSession, base_dir: str, hours: int = PAYMENT_HOURS) -> DataFrame:
    """Completed checkouts per day and device, and how many no purchase followed, to spot failures of the payment step."""
    raw = M.year_of_events(read_table(spark, base_dir, "app_events")).where("event_type = 'checkout_complete'")
    completions = M.unique_events(raw)
    paid = paid_completions(raw, read_table(spark, base_dir, "purchases"), hours).withColumn("paid", F.lit(True))
    per = completions.join(paid, ["user_id", "event_time"], "left").groupBy(F.to_date("event_time").alias("event_date"), "os", "device").agg(
        F.count("*").alias("completions"), F.count_if(F.col("paid").isNull()).alias("unpaid"))
    return per.withColumn("unpaid_pct", C.pct("unpaid", "completions"))


# ---------------------------------------------------------------- revenue

def revenue_drivers(monthly: DataFrame) -> DataFrame:
    """Split each month's change in revenue into what audience, paying share, orders per payer and order value added.

    ``monthly`` has month, active_users, payers, orders and revenue.  With logarithmic mean weights
    the four parts add up to the change exactly.  Without the calendar month before, or with
    revenue of 0 or less in one of both, there is nothing to split.
    """
    now = monthly.select("month", "revenue", "payers", F.struct(F.col("active_users").cast("double").alias("from_audience"), (F.col("payers") / F.col("active_users")).alias("from_paying_share"),
                                                                F.try_divide("orders", "payers").alias("from_frequency"), F.try_divide("revenue", "orders").alias("from_order_value")).alias("by"))
    rows = now.join(now.select(F.add_months("month", 1).alias("month"), F.col("revenue").alias("before"), F.col("payers").alias("payers_before"), F.col("by").alias("by_before")), "month", "left")
    change = F.col("revenue") - F.col("before")
    weight = F.when(F.col("revenue") == F.col("before"), F.col("revenue")).otherwise(change / F.log(F.col("revenue") / F.col("before")))
    splits = (F.col("revenue") > 0) & (F.col("before") > 0) & (F.col("payers") > 0) & (F.col("payers_before") > 0)
    names = ["from_audience", "from_paying_share", "from_frequency", "from_order_value"]
    return rows.select("month", "revenue", change.alias("change"), *[F.when(splits, weight * F.log(F.col(f"by.{x}") / F.col(f"by_before.{x}"))).alias(x) for x in names])


def revenue_drivers_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What moved each month's commission revenue."""
    _, events, orders = M.load_clean(spark, base_dir)
    counts = orders.groupBy(F.col("order_month").alias("month")).agg(F.count_distinct("order_id").alias("orders"))
    return revenue_drivers(M.arpu_by_month(events, orders).join(counts, "month", "left").fillna({"orders": 0}))
