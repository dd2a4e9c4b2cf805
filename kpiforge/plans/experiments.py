"""A/B tests on the marketplace app: clean assignments, overlap, horizons, arm metrics and decisions.

Assignments (``test_assignments``) are cleaned once: arm labels trimmed and
upper-cased, identical rows dropped, and users seen in more than one test
or in both arms of a test removed from every test.  Events and orders are
reduced to per-user facts before they meet the participants, so the
statistics are aggregations over one row per user.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions import columns as C
from kpiforge.functions.distributions import normal_ppf, normal_sf
from kpiforge.operators.cleaning import is_subset
from kpiforge.operators.joins import join_keys, mark
from kpiforge.operators.reshape import with_share
from kpiforge.operators.stats import proportion_ztest, two_sample_tests, welch_test
from kpiforge.plans.marketplace import COMMISSION, FUNNEL_EVENTS, LOAD_TEST_USER
from kpiforge.sources import read_table

CONTROL, TREATMENT = "A", "B"
INTERFACE_TEST = "checkout_redesign"
BONUS_TEST = "bonus_points"
BONUS_PERIOD = ("2024-11-04", "2024-12-01")     # half-open, on order time
BEFORE_BONUS = ("2024-10-08", "2024-11-04")     # as long, and ending where the test begins
#: Half-widths of 95 percent intervals in standard errors: for one metric, and for four together.
ONE_INTERVAL, FOUR_INTERVALS = 1.959964, 2.497705


def clean_assignments(assignments: DataFrame) -> DataFrame:
    """Arm labels trimmed and upper-cased; identical rows once."""
    return assignments.select("user_id", "ab_test", F.upper(C.trim_ws("arm")).alias("arm"), "device",
                              "assigned_at").distinct()


def overlapping_users(assignments: DataFrame) -> DataFrame:
    """Users in more than one test or in both arms of a test, with the two reasons as flags."""
    per_test = assignments.groupBy("user_id", "ab_test").agg(F.count_distinct("arm").alias("_arms"))
    per_user = per_test.groupBy("user_id").agg(F.count(F.lit(1)).alias("_tests"), F.max("_arms").alias("_max_arms"))
    return per_user.select("user_id", (F.col("_tests") > 1).alias("in_tests"), (F.col("_max_arms") > 1).alias("in_arms"))


def participants(assignments: DataFrame, test: str | None = None) -> DataFrame:
    """One row per (test, user) of clean participants: arm, device and earliest assignment time.

    Overlap is detected over all tests before a single test is chosen.
    """
    clean = clean_assignments(assignments)
    bad = overlapping_users(clean).where(F.col("in_tests") | F.col("in_arms")).select("user_id")
    kept = clean.join(bad, "user_id", "left_anti")
    if test is not None:
        kept = kept.where(F.col("ab_test") == test)
    first = kept.groupBy("ab_test", "user_id").agg(
        F.min_by(F.struct("arm", "device", "assigned_at"), F.struct("assigned_at", "device")).alias("_a"))
    return first.select("ab_test", "user_id", F.col("_a.arm").alias("arm"), F.col("_a.device").alias("device"),
                        F.col("_a.assigned_at").alias("assigned_at"))


def experiment_events(assignments: DataFrame, events: DataFrame, test: str = INTERFACE_TEST) -> DataFrame:
    """Events of one test's clean participants (load-test account and repeated rows removed)."""
    ev = events.where(F.col("user_id") != LOAD_TEST_USER).dropDuplicates(["event_id"])
    p = participants(assignments, test).select("user_id", "arm", "device", "assigned_at")
    tagged = ev.select("event_id", "user_id", "event_time", "event_type").join(p, "user_id")
    return tagged.select("event_id", "user_id", "event_time", "event_type", "arm", "device", "assigned_at")


def experiment_events_report(spark: SparkSession, base_dir: str, test: str = INTERFACE_TEST) -> DataFrame:
    return experiment_events(read_table(spark, base_dir, "test_assignments"),
                             read_table(spark, base_dir, "app_events"), test)


def within_horizon(tagged: DataFrame, days: float = 7.0) -> DataFrame:
    """Keep events at most ``days`` fractional days after assignment (no lower bound)."""
    elapsed = C.elapsed_days("assigned_at", "event_time", "fraction")
    return tagged.withColumn("elapsed_days", elapsed).where(
        C.elapsed_micros("assigned_at", "event_time") <= F.lit(int(days * C.MICROS_PER_DAY)))


def within_horizon_report(spark: SparkSession, base_dir: str, days: float = 7.0) -> DataFrame:
    tagged = experiment_events_report(spark, base_dir)
    return within_horizon(tagged, days).select("event_id", "user_id", "event_time", "event_type", "arm",
                                                "assigned_at", "elapsed_days")


def overlap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = clean_assignments(read_table(spark, base_dir, "test_assignments"))
    flags = overlapping_users(clean)
    one = flags.agg(F.count_if("in_tests").alias("tests"), F.count_if("in_arms").alias("arms"),
                    F.count_if(F.col("in_tests") | F.col("in_arms")).alias("any"), F.count(F.lit(1)).alias("_all"))
    rows = one.select("_all", F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("users"))
                                                  for k in ("tests", "arms", "any")])).alias("r"))
    return rows.select("r.kind", "r.users", C.pct("r.users", "_all").alias("share_pct"))


def participant_coverage(assignments: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Whether every clean participant occurs in each source by ``user_id``, and how many don't: a test can't measure those."""
    users = participants(assignments).select("user_id")
    rows = [is_subset(users, source, ["user_id"]).select(F.lit(name).alias("source"), "missing_keys", "is_subset") for name, source in sources.items()]
    return functools.reduce(DataFrame.unionByName, rows).withColumnsRenamed({"missing_keys": "missing_users", "is_subset": "covered"})


def participant_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return participant_coverage(read_table(spark, base_dir, "test_assignments"),
                                {name: read_table(spark, base_dir, name) for name in ("app_users", "app_events")})


def arm_balance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users and share per arm for every test, overall (device 'all') and per device."""
    p = participants(read_table(spark, base_dir, "test_assignments"))
    per_dev = p.groupBy("ab_test", "device", "arm").agg(F.count(F.lit(1)).alias("users"))
    overall = p.groupBy("ab_test", "arm").agg(F.count(F.lit(1)).alias("users")).select(
        "ab_test", F.lit("all").alias("device"), "arm", "users")
    return with_share(per_dev.unionByName(overall), "users", "share_pct", ["ab_test", "device"])


def sample_sufficiency_report(spark: SparkSession, base_dir: str, p: float = 0.3, mde: float = 0.03,
                              alpha: float = 0.05, power: float = 0.8) -> DataFrame:
    """Required users per arm for a two-sided two-proportion test (Cohen's h, 1:1) against actual users.

    The requirement depends only on the parameters, so it is a constant of
    the plan; the actual counts are a grouped distinct count.
    """
    import math
    h = 2 * math.asin(math.sqrt(p)) - 2 * math.asin(math.sqrt(p + mde))
    required = math.ceil(2 * ((normal_ppf(1 - alpha / 2) + normal_ppf(power)) / h) ** 2)
    part = participants(read_table(spark, base_dir, "test_assignments"))
    per = part.groupBy("ab_test", "arm").agg(F.count(F.lit(1)).alias("actual"))
    return per.select("ab_test", "arm", "actual", F.lit(required).cast("long").alias("required"),
                      (F.col("actual") >= required).alias("sufficient"))


def goal_converters(assignments: DataFrame, events: DataFrame, test: str, goal: str, days: float) -> DataFrame:
    """Participants of ``test`` flagged ``converted`` when a goal event falls within the horizon."""
    p = participants(assignments, test)
    goals = (events.where((F.col("event_type") == goal) & (F.col("user_id") != LOAD_TEST_USER))
             .select("user_id", "event_time").join(p.select("user_id", "assigned_at"), "user_id"))
    hits = goals.where(C.elapsed_micros("assigned_at", "event_time") <= F.lit(int(days * C.MICROS_PER_DAY)))
    return mark(p, hits.select("user_id"), ["user_id"], "converted")


def ab_test_decision_report(spark: SparkSession, base_dir: str, test: str = INTERFACE_TEST,
                            goal: str = "checkout_complete", days: float = 7.0, alpha: float = 0.05) -> DataFrame:
    """Converters within the horizon per arm and a one-sided pooled z-test of B above A."""
    flagged = goal_converters(read_table(spark, base_dir, "test_assignments"),
                              read_table(spark, base_dir, "app_events"), test, goal, days)
    z = proportion_ztest(flagged, "arm", "converted", CONTROL, TREATMENT, ["ab_test"], alpha)
    rate_a, rate_b = F.try_divide(F.col("x_a"), F.col("n_a")), F.try_divide(F.col("x_b"), F.col("n_b"))
    return z.select("ab_test", F.col("n_a").alias("users_a"), F.col("n_b").alias("users_b"),
                    F.col("x_a").alias("converters_a"), F.col("x_b").alias("converters_b"),
                    rate_a.alias("rate_a"), rate_b.alias("rate_b"), (100.0 * (rate_b - rate_a)).alias("uplift_pts"),
                    "z", "p_value", "significant")


def funnel_by_arm_report(spark: SparkSession, base_dir: str, test: str = INTERFACE_TEST) -> DataFrame:
    """Participants reaching each funnel event per arm; arms without events keep zero rows."""
    assignments = read_table(spark, base_dir, "test_assignments")
    p = participants(assignments, test)
    tagged = experiment_events(assignments, read_table(spark, base_dir, "app_events"), test)
    flags = tagged.where(F.col("event_type").isin(FUNNEL_EVENTS)).groupBy("user_id").agg(
        *[F.max(F.col("event_type") == e).alias(f"_{e}") for e in FUNNEL_EVENTS])
    per_user = p.select("user_id", "arm").join(flags, "user_id", "left")
    per_arm = per_user.groupBy("arm").agg(F.count(F.lit(1)).alias("assigned"),
                                          *[F.count_if(F.col(f"_{e}")).alias(e) for e in FUNNEL_EVENTS])
    rows = per_arm.select("arm", "assigned", F.explode(F.array(*[
        F.struct(F.lit(i).alias("step_no"), F.lit(e).alias("step"), F.col(e).alias("users"))
        for i, e in enumerate(FUNNEL_EVENTS, 1)])).alias("r"))
    return rows.select("arm", F.col("r.step_no").cast("int").alias("step_no"), "r.step",
                       F.col("r.users").cast("long").alias("users"), "assigned", C.pct("r.users", "assigned").alias("pct"))


def experiment_user_metrics(assignments: DataFrame, purchases: DataFrame, test: str = BONUS_TEST,
                            period: tuple[str, str] = BONUS_PERIOD) -> DataFrame:
    """Per participant: purchase flag, order rows, gross value and commission revenue in the period."""
    p = participants(assignments, test).select("user_id", "arm")
    lo, hi = (F.lit(f"{d} 00:00:00").cast("timestamp_ntz") for d in period)
    lines = purchases.where((F.col("order_date") >= lo) & (F.col("order_date") < hi)).dropDuplicates(
        ["order_id", "product_id"])
    per = lines.groupBy("user_id").agg(F.count(F.lit(1)).alias("_rows"), F.sum("total_price").alias("_gross"))
    out = p.join(per, "user_id", "left")
    gross = F.coalesce(F.col("_gross"), F.lit(0.0))
    return out.select("user_id", "arm", F.col("_rows").isNotNull().alias("purchased"),
                      F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("order_rows"),
                      gross.alias("gross_value"), (gross * F.lit(COMMISSION)).alias("revenue"))


def _bonus_metrics(spark, base_dir):
    return experiment_user_metrics(read_table(spark, base_dir, "test_assignments"),
                                   read_table(spark, base_dir, "purchases"))


def experiment_user_metrics_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bonus_metrics(spark, base_dir)


def arm_scorecard_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversion, ARPU, ARPPU, AOV and revenue per arm of the bonus test, with uplift against A."""
    m = _bonus_metrics(spark, base_dir)
    per = m.groupBy("arm").agg(F.count(F.lit(1)).alias("users"), F.count_if("purchased").alias("buyers"),
                               F.sum("revenue").alias("revenue"), F.sum("gross_value").alias("_gross"),
                               F.sum("order_rows").alias("_rows"))
    per = per.select("arm", "users", "buyers", C.pct("buyers", "users", None).alias("conversion_pct"),
                     C.safe_div("revenue", "users").alias("arpu"),
                     F.coalesce(C.safe_div("revenue", "buyers"), F.lit(0.0)).alias("arppu"),
                     F.coalesce(C.safe_div("_gross", "_rows"), F.lit(0.0)).alias("aov"), "revenue")
    control = per.where(F.col("arm") == CONTROL).select(F.col("conversion_pct").alias("_ctrl"))
    out = join_keys(per, control, [], "left")
    rel = F.when((F.col("arm") != CONTROL) & (F.col("_ctrl") != 0), 100.0 * (F.col("conversion_pct") / F.col("_ctrl") - 1.0))
    return out.select("arm", "users", "buyers", "conversion_pct", "arpu", "arppu", "aov", "revenue",
                      (F.col("conversion_pct") - F.col("_ctrl")).alias("uplift_pts"), rel.alias("uplift_rel_pct"))


def bonus_test_ztest_report(spark: SparkSession, base_dir: str, alpha: float = 0.05) -> DataFrame:
    """One-sided pooled z-test of purchase conversion, B above A, overall and per device."""
    assignments = read_table(spark, base_dir, "test_assignments")
    m = _bonus_metrics(spark, base_dir).join(participants(assignments, BONUS_TEST).select("user_id", "device"), "user_id")
    scoped = m.select("arm", "purchased", F.explode(F.array(F.lit("all"), F.col("device"))).alias("scope"))
    z = proportion_ztest(scoped, "arm", "purchased", CONTROL, TREATMENT, ["scope"], alpha)
    return z.select("scope", "n_a", "n_b", "x_a", "x_b", "z", "p_value", "significant")


def bonus_test_revenue_tests_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welch t and Mann-Whitney tests of revenue per participant (zeros included), B above A."""
    return two_sample_tests(_bonus_metrics(spark, base_dir), "arm", "revenue", TREATMENT, CONTROL)


def pre_test_check_report(spark: SparkSession, base_dir: str, period: tuple[str, str] = BEFORE_BONUS, alpha: float = 0.05) -> DataFrame:
    """Whether the bonus test's arms already differed in buying before it began: share of buyers and revenue, both two-sided.

    What can't be computed (an empty arm, no variance) is NULL, and so is the verdict if neither test could be made.
    """
    users = experiment_user_metrics(read_table(spark, base_dir, "test_assignments"), read_table(spark, base_dir, "purchases"), BONUS_TEST, period)
    buyers = proportion_ztest(users, "arm", "purchased", CONTROL, TREATMENT).withColumn("z_p_value", 2 * normal_sf(F.abs("z")))
    revenue = welch_test(users, "arm", "revenue", TREATMENT, CONTROL)
    rows = join_keys(buyers.select("n_a", "n_b", "x_a", "x_b", "z", "z_p_value"), revenue, [])
    least = F.least("z_p_value", "welch_p")  # of those that are not NULL
    return rows.select(F.col("n_a").alias("users_a"), F.col("n_b").alias("users_b"), F.col("x_a").alias("buyers_a"), F.col("x_b").alias("buyers_b"), "z", "z_p_value",
                       F.col("mean2").alias("arpu_a"), F.col("mean1").alias("arpu_b"), F.col("welch_t").alias("t"), F.col("welch_p").alias("t_p_value"), (least >= alpha).alias("balanced"))


def effect_intervals(users: DataFrame) -> DataFrame:
    """Difference of treatment and control in four metrics, with confidence intervals for each alone and for all together.

    Each metric is a ratio of two sums over an arm's users; its error comes from how far the users'
    own values lie from that ratio.
    """
    buyer, one = F.col("purchased").cast("double"), F.lit(1.0)
    ratios = {"conversion_pct": (100 * buyer, one), "arpu": (F.col("revenue"), one), "arppu": (F.col("revenue"), buyer), "aov": (F.col("gross_value"), F.col("order_rows").cast("double"))}
    cells = F.explode(F.array(*[F.struct(F.lit(name).alias("metric"), x.alias("x"), y.alias("y")) for name, (x, y) in ratios.items()]))
    rows = users.where(F.col("arm").isin(CONTROL, TREATMENT)).select("arm", cells.alias("c")).select("arm", "c.*")
    ratio = rows.groupBy("arm", "metric").agg(F.try_divide(F.sum("x"), F.sum("y")).alias("ratio"), F.avg("y").alias("mean_y"))
    apart = rows.join(F.broadcast(ratio), ["arm", "metric"])  # two arms of four metrics
    spread = apart.groupBy("arm", "metric").agg(F.first("ratio").alias("ratio"), F.try_divide(F.var_samp(F.col("x") - F.col("ratio") * F.col("y")), F.count("*") * F.pow(F.first("mean_y"), F.lit(2))).alias("error"))
    names = users.sparkSession.createDataFrame([(name,) for name in ratios], "metric string")
    out = names.join(spread, "metric", "left").groupBy("metric").agg(*[F.max(F.when(F.col("arm") == arm, F.col(c))).alias(f"{c}_{side}") for c in ("ratio", "error") for arm, side in ((CONTROL, "a"), (TREATMENT, "b"))])
    diff, error = F.col("ratio_b") - F.col("ratio_a"), F.sqrt(F.col("error_a") + F.col("error_b"))
    return out.select("metric", F.col("ratio_a").alias("value_a"), F.col("ratio_b").alias("value_b"), diff.alias("diff"), error.alias("se"), (diff - ONE_INTERVAL * error).alias("low"), (diff + ONE_INTERVAL * error).alias("high"),
                      (diff - FOUR_INTERVALS * error).alias("low_all"), (diff + FOUR_INTERVALS * error).alias("high_all"))


def bonus_effect_intervals_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How large the bonus test's effect on conversion, ARPU, ARPPU and order value may be."""
    return effect_intervals(_bonus_metrics(spark, base_dir))
