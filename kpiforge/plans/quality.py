"""Data-quality and profiling jobs over the raw tables: the checks an analyst runs before any report.

Each job is a single-pass aggregation per table where possible; the
registered defaults name the table and columns a check is usually run on,
and the underlying operators in :mod:`kpiforge.operators.profiling` take
any DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions import columns as C
from kpiforge.operators import outliers as O
from kpiforge.operators import profiling as P
from kpiforge.plans import funding as FUND
from kpiforge.plans import marketplace as M
from kpiforge.sources import read_table


def null_profile_report(spark: SparkSession, base_dir: str, table: str = "startup_rounds") -> DataFrame:
    return P.null_profile(read_table(spark, base_dir, table))


def numeric_profile_report(spark: SparkSession, base_dir: str, table: str = "flat_ads",
                           columns=("last_price", "total_area", "rooms", "ceiling_height", "days_exposition"),
                           by=("settlement_type",)) -> DataFrame:
    """Numeric columns of a table per group, by default listing measures per settlement type."""
    return P.numeric_profile(read_table(spark, base_dir, table), list(columns), list(by))


def category_profile_report(spark: SparkSession, base_dir: str, table: str = "app_users",
                            columns=("gender", "region", "acq_channel", "buyer_segment")) -> DataFrame:
    """Text columns of a table, by default raw account attributes (before normalisation), to expose case and spacing variants."""
    df = read_table(spark, base_dir, table)
    if table == "app_users":
        df = df.select("*", C.json_struct("user_params", M.USER_ATTRIBUTES).alias("a")).select("*", "a.*")
    return P.category_profile(df, list(columns))


def time_coverage_report(spark: SparkSession, base_dir: str, table: str = "app_events", column: str = "event_time") -> DataFrame:
    return P.time_coverage(read_table(spark, base_dir, table), column)


def duplicate_report(spark: SparkSession, base_dir: str, table: str = "purchases", keys=("order_id", "product_id")) -> DataFrame:
    """Repeated keys of a table, by default of the raw order lines; without ``keys``, repeated rows."""
    return P.duplicate_report(read_table(spark, base_dir, table), list(keys))


def integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphan keys of events, purchases, shop lines and reviews against their parent tables."""
    links = [("app_events", "user_id", "app_users", "user_id"), ("purchases", "user_id", "app_users", "user_id"),
             ("app_events", "product_id", "catalog", "product_id"), ("purchases", "product_id", "catalog", "product_id"),
             ("shop_lines", "order_id", "shop_orders", "order_id"), ("shop_reviews", "order_id", "shop_orders", "order_id"),
             ("purchases", "user_id", "app_events", "user_id")]
    return P.integrity_report({name: read_table(spark, base_dir, name) for link in links for name in link[::2]}, links)


def rule_violations_report(spark: SparkSession, base_dir: str) -> DataFrame:
    p = read_table(spark, base_dir, "purchases")
    a = read_table(spark, base_dir, "flat_ads")
    pr = P.rule_violations(p, "purchases", {
        "quantity_nonpositive": F.col("quantity") <= 0,
        "price_negative": F.col("unit_price") < 0,
        "total_mismatch": F.abs(F.col("quantity") * F.col("unit_price") - F.col("total_price")) > 0.01})
    ar = P.rule_violations(a, "flat_ads", {
        "floor_above_total": F.col("floor") > F.col("floors_total"),
        "ceiling_out_of_range": (F.col("ceiling_height") < 2) | (F.col("ceiling_height") > 6),
        "area_nonpositive": F.col("total_area") <= 0,
        "kitchen_exceeds_area": F.col("kitchen_area") > F.col("total_area")})
    return pr.unionByName(ar)


def id_format_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    specs = [("shop_orders", ["order_id", "customer_id"]), ("shop_lines", ["order_id", "seller_id"]),
             ("shop_reviews", ["review_id", "order_id"])]
    out = None
    for table, cols in specs:
        r = P.id_format_profile(read_table(spark, base_dir, table), table, cols)
        out = r if out is None else out.unionByName(r)
    return out


def payload_pattern_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct users per (event type, payload class) over all raw event rows."""
    ev = read_table(spark, base_dir, "app_events")
    return ev.groupBy("event_type", P.payload_class("event_params").alias("payload_class")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users"))


def multiplicity_profile_report(spark: SparkSession, base_dir: str, table: str = "app_events", entity: str = "user_id",
                                value: str | None = None) -> DataFrame:
    """Rows, or distinct values, per entity; by default events per user in the raw log (the load-test account is the far tail)."""
    return P.multiplicity_profile(read_table(spark, base_dir, table), entity, value)


def values_per_entity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many devices a user has, how many tests a user is in, and from how many cities a listener listens."""
    profiles = {"devices_per_user": (M.load_events(spark, base_dir), "user_id", "device"),
                "tests_per_user": (read_table(spark, base_dir, "test_assignments"), "user_id", "ab_test"),
                "cities_per_listener": (read_table(spark, base_dir, "book_usage"), "puid", "usage_geo_id")}
    parts = [P.multiplicity_profile(df.where(F.col(entity).isNotNull()), entity, value).select(F.lit(name).alias("profile"), "*")
             for name, (df, entity, value) in profiles.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def value_counts_report(spark: SparkSession, base_dir: str, table: str = "shop_orders", column: str = "order_status") -> DataFrame:
    return P.value_counts(read_table(spark, base_dir, table), column)


def attrition_report(spark: SparkSession, base_dir: str, year: int = M.REPORT_YEAR) -> DataFrame:
    """Rows removed by each cleaning step of the event, purchase and funding loads."""
    ev = read_table(spark, base_dir, "app_events")
    events = P.keyed_attrition(ev, {"year_filter": C.year_range("event_time", year), "load_test_account": F.col("user_id") != M.LOAD_TEST_USER}, M.EVENT_KEY, "app_events_clean")
    pu = read_table(spark, base_dir, "purchases")
    orders = P.keyed_attrition(pu, {"year_filter": C.year_range("order_date", year)}, ["order_id", "product_id"], "purchases_clean")
    raw = read_table(spark, base_dir, "startup_rounds")
    steps = FUND.clean_funding_steps(raw)
    fund = P.attrition([("input", raw)] + steps, "funding_clean")
    return events.unionByName(orders).unionByName(fund)


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per event day and delay band between event time and receipt, with the largest delay."""
    ev = read_table(spark, base_dir, "app_events").dropDuplicates(["event_id"])
    delay = C.elapsed_micros("event_time", "received_at")
    hour = 3_600_000_000
    band = (F.when(delay < hour, "under_1h").when(delay < 24 * hour, "1h_to_1d")
            .when(delay < 7 * 24 * hour, "1d_to_7d").otherwise("over_7d"))
    return ev.groupBy(F.to_date("event_time").alias("event_date"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("events"), (F.max(delay) / F.lit(float(hour))).alias("max_delay_hours"))


def reconcile_totals_report(spark: SparkSession, base_dir: str, tol: float = 0.01) -> DataFrame:
    p = read_table(spark, base_dir, "purchases").dropDuplicates(["order_id", "product_id"])
    derived = F.col("quantity") * F.col("unit_price")
    return p.where(F.abs(derived - F.col("total_price")) > tol).select(
        "order_id", "product_id", "total_price", derived.alias("derived"), (F.col("total_price") - derived).alias("diff"))


def _grouped(spark: SparkSession, base_dir: str, table: str, group: str | None) -> DataFrame:
    """A table with its group as text in ``group_value``; without a group, all rows are one, named null."""
    return read_table(spark, base_dir, table).withColumn("group_value", (F.col(group) if group else F.lit(None)).cast("string"))


def histogram_report(spark: SparkSession, base_dir: str, bins: int = 50, table: str = "flat_ads", column: str = "last_price",
                     group: str | None = "settlement_type") -> DataFrame:
    """Histogram of a column per group, by default of listing prices per settlement type."""
    h = O.histogram(_grouped(spark, base_dir, table, group), column, bins, ["group_value"])
    return h.select("group_value", "bin", "lo", "hi", "rows")


def box_summary_report(spark: SparkSession, base_dir: str, table: str = "book_usage", column: str = "hours",
                       group: str | None = "usage_geo_id_name") -> DataFrame:
    """Box-plot numbers of a column per group, by default of listening hours per city."""
    b = O.box_summary(_grouped(spark, base_dir, table, group), column, ["group_value"])
    return b.select("group_value", "n", "q1", "median", "q3", "iqr",
                    "whisker_low", "whisker_high", "outliers")


def approx_quantiles_report(spark: SparkSession, base_dir: str, table: str = "purchases", column: str = "total_price",
                            group: str | None = "quantity") -> DataFrame:
    """Sketch quantiles of a column per group, by default of order-line totals per quantity."""
    q = O.approx_quantiles(_grouped(spark, base_dir, table, group), column, ["group_value"])
    return q.select("group_value", "p", "value")


def mask_iqr_outliers_report(spark: SparkSession, base_dir: str) -> DataFrame:
    ads = read_table(spark, base_dir, "flat_ads").dropDuplicates(["id"])
    return O.mask_iqr(ads, "last_price", ["settlement_type"]).select("id", "settlement_type", "last_price")
