"""Second web shop: delivery, sales and seller marts and the reports built on them.

Raw inputs are ``shop_orders`` (times as text), ``shop_lines`` (exact decimal
money) and ``shop_reviews`` (scores as text).  Lines are reduced to one row
per order before they meet orders, and reviews are validated before any
join, so the only fan-out is the intended one (an order with two reviews
counts twice, as in the reporting convention the marts keep).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions import columns as C
from kpiforge.operators.joins import join_keys
from kpiforge.operators.ranking import quantile_columns
from kpiforge.operators.reshape import top_k, with_share
from kpiforge.operators.stats import pearson, spearman, strength_label
from kpiforge.session import dataset_slot
from kpiforge.sources import read_table, write_table, write_csv_extract

DELIVERED = "delivered"
MIN_ORDERS = 20          # minimum rows for a state or month to be reported
MONEY = "decimal(38,2)"


def money_per(total: str, count: str) -> "F.Column":
    """Money per item, rounded once, half up, in whole cents; NULL if there are no items."""
    cents, n = (F.abs(F.col(total)) * 100).cast("long"), F.nullif(F.col(count).cast("long"), F.lit(0))
    rounded = F.call_function("div", 2 * cents + n, 2 * n).cast("decimal(36,0)")
    return (F.signum(total).cast("decimal(1,0)") * rounded * F.lit("0.01").cast("decimal(3,2)")).cast(MONEY)


# ---------------------------------------------------------------- cleaning

def clean_review_scores(reviews: DataFrame) -> DataFrame:
    """Reviews whose score text, trimmed, is one digit 1-5, with the score as an integer."""
    s = C.trim_ws("review_score")
    return reviews.where(s.rlike("^[1-5]$")).select(
        "review_id", "order_id", s.cast("int").alias("review_score"),
        "review_creation_date", "review_answer_timestamp")


def review_scores_clean_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_review_scores(read_table(spark, base_dir, "shop_reviews"))


def parsed_orders(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id", "customer_id", "customer_state", "order_status",
        C.parse_ts("order_purchase_timestamp").alias("purchased_at"),
        C.parse_ts("order_delivered_customer_date").alias("delivered_at"),
        C.parse_ts("order_estimated_delivery_date").alias("estimated_at"))


# ---------------------------------------------------------------- marts

def delivery_rows(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Delivered orders with all three dates, one row per (order, valid review)."""
    o = parsed_orders(orders).where(
        (F.col("order_status") == DELIVERED) & F.col("purchased_at").isNotNull()
        & F.col("delivered_at").isNotNull() & F.col("estimated_at").isNotNull())
    r = clean_review_scores(reviews).select("order_id", "review_score")
    rows = o.join(r, "order_id")
    late = F.col("delivered_at") > F.col("estimated_at")
    return rows.select(
        F.year("purchased_at").alias("year"), F.month("purchased_at").alias("month"), "customer_state",
        "order_id", "review_score", late.alias("is_late"),
        F.when(late, C.elapsed_days("estimated_at", "delivered_at", "trunc")).otherwise(F.lit(0)).alias("delay_days"),
        C.elapsed_days("purchased_at", "delivered_at", "trunc").alias("delivery_days"),
        C.elapsed_days("purchased_at", "estimated_at", "trunc").alias("promised_days"))


def delivery_mart(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per (year, month, customer state; NULL state kept): rows, late share, delays and mean score."""
    rows = delivery_rows(orders, reviews)
    g = rows.groupBy("year", "month", "customer_state").agg(
        F.count(F.lit(1)).alias("total_orders"), F.count_distinct("order_id").alias("distinct_orders"),
        F.count_if("is_late").alias("late_orders"), F.avg("delay_days").alias("_delay"),
        F.avg("delivery_days").alias("_deliv"), F.avg("promised_days").alias("_prom"),
        F.avg("review_score").alias("_score"))
    return g.select("year", "month", "customer_state", "total_orders", "distinct_orders", "late_orders",
                    C.pct("late_orders", "total_orders").alias("late_pct"),
                    F.round("_delay", 2).alias("avg_delay_days"), F.round("_deliv", 2).alias("avg_delivery_days"),
                    F.round("_prom", 2).alias("avg_promised_days"), F.round("_score", 2).alias("avg_score"))


def order_totals(lines: DataFrame) -> DataFrame:
    """One row per order: exact decimal sum of price + freight over its lines."""
    return lines.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("order_value"))


def sales_mart(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per (year, month, customer state): orders, revenue, AOV, customers and revenue per customer."""
    o = parsed_orders(orders).where((F.col("order_status") == DELIVERED) & F.col("customer_state").isNotNull())
    # order ids are unique in the orders table and lines are summed to one row per order, so each
    # row is one order: a plain count, leaving customers as the only distinct count (no Expand)
    rows = o.join(order_totals(lines), "order_id")
    g = rows.groupBy(F.year("purchased_at").alias("year"), F.month("purchased_at").alias("month"),
                     "customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_value").cast(MONEY).alias("revenue"),
        F.count_distinct("customer_id").alias("customers"))
    return g.select("year", "month", "customer_state", "orders", "revenue",
                    money_per("revenue", "orders").alias("aov"), "customers",
                    money_per("revenue", "customers").alias("revenue_per_customer"))


def seller_order_facts(orders: DataFrame, lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per (delivered order, seller) with the order's valid reviews: line count and review sums.

    Lines are counted per (order, seller) and reviews summed per order before
    the one-to-one join, so an order with L lines and R reviews stands for
    its L x R (line, review) rows without those pairs ever being formed.
    """
    delivered = orders.where(F.col("order_status") == DELIVERED).select("order_id")
    per_line = lines.join(delivered, "order_id", "left_semi").groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.max("seller_state").alias("_state"))
    score = F.col("review_score")
    per_review = clean_review_scores(reviews).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_reviews"), F.sum(score).alias("_score_sum"),
        F.count_if(score <= 2).alias("_negative"), F.count_if(score >= 4).alias("_positive"))
    return per_line.join(per_review, "order_id")


def seller_mart(orders: DataFrame, lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: rows, distinct orders, mean score, negative (<=2) and positive (>=4) counts and rates.

    A row is a (line, valid review) pair of a delivered order: an order with
    two reviews counts twice.  The pair counts come from per-order facts
    weighted by the line count, so no pair is materialised.
    """
    facts = seller_order_facts(orders, lines, reviews)
    w = F.col("_lines")
    g = facts.groupBy("seller_id").agg(
        F.max("_state").alias("seller_state"), F.sum(w * F.col("_reviews")).alias("total_orders"),
        F.count(F.lit(1)).alias("distinct_orders"), F.sum(w * F.col("_score_sum")).alias("_score_total"),
        F.sum(w * F.col("_negative")).alias("negative"), F.sum(w * F.col("_positive")).alias("positive"))
    return g.select("seller_id", "seller_state", F.col("total_orders").cast("long").alias("total_orders"),
                    F.col("distinct_orders").cast("long").alias("distinct_orders"),
                    F.round(F.col("_score_total") / F.col("total_orders"), 2).alias("avg_score"),
                    F.col("negative").cast("long").alias("negative"), F.col("positive").cast("long").alias("positive"),
                    C.pct("negative", "total_orders").alias("negative_rate"),
                    C.pct("positive", "total_orders").alias("positive_rate"))


def load_marts(spark: SparkSession, base_dir: str):
    orders = read_table(spark, base_dir, "shop_orders")
    lines = read_table(spark, base_dir, "shop_lines")
    reviews = read_table(spark, base_dir, "shop_reviews")
    return orders, lines, reviews


def delivery_mart_table(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, _, reviews = load_marts(spark, base_dir)
    return write_table(delivery_mart(orders, reviews), dataset_slot(spark, "delivery_mart", base_dir))


def sales_mart_table(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, lines, _ = load_marts(spark, base_dir)
    return write_table(sales_mart(orders, lines), dataset_slot(spark, "sales_mart", base_dir))


def seller_mart_table(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, lines, reviews = load_marts(spark, base_dir)
    return write_table(seller_mart(orders, lines, reviews), dataset_slot(spark, "seller_mart", base_dir))


def mart_extracts_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write each mart as a header CSV folder for BI use; one row per mart with rows and header."""
    orders, lines, reviews = load_marts(spark, base_dir)
    root = dataset_slot(spark, "mart_extracts", base_dir)
    marts = {"delivery": delivery_mart(orders, reviews), "sales": sales_mart(orders, lines),
             "seller": seller_mart(orders, lines, reviews)}
    rows = []
    for name, mart in marts.items():
        back = write_csv_extract(mart, f"{root}/{name}")
        rows.append(back.agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(name).alias("mart"), "rows_written", F.lit(",".join(mart.columns)).alias("header")))
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


# ---------------------------------------------------------------- delivery reports

def _delivery(spark, base_dir):
    orders, _, reviews = load_marts(spark, base_dir)
    return delivery_mart(orders, reviews)


def pooled_rates(mart: DataFrame, min_n: int = MIN_ORDERS) -> tuple[DataFrame, DataFrame]:
    """(monthly, per-state) pooled late rates: sum late / sum rows, groups under ``min_n`` dropped."""
    agg = [F.sum("total_orders").alias("orders"), F.sum("late_orders").alias("late")]
    monthly = mart.groupBy("year", "month").agg(*agg).where(F.col("orders") >= min_n)
    states = (mart.where(F.col("customer_state").isNotNull()).groupBy("customer_state").agg(*agg)
              .where(F.col("orders") >= min_n))
    return (monthly.withColumn("late_pct", C.pct("late", "orders")),
            states.withColumn("late_pct", C.pct("late", "orders")))


def pooled_late_rate_report(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    monthly, states = pooled_rates(_delivery(spark, base_dir))
    m = monthly.select(F.lit("month").alias("scope"), "year", "month", F.lit(None).cast("string").alias("customer_state"),
                       "orders", "late", "late_pct", F.lit(None).cast("int").alias("rank"))
    s = top_k(states, [F.desc("late_pct"), F.asc("customer_state")], k).select(
        F.lit("state").alias("scope"), F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"),
        "customer_state", "orders", "late", "late_pct", "rank")
    return m.unionByName(s)


def delay_tiers_report(spark: SparkSession, base_dir: str, cuts=(5.0, 10.0, 20.0)) -> DataFrame:
    """States with enough rows, tiered by the unweighted mean of their monthly late rates."""
    mart = _delivery(spark, base_dir).where(F.col("customer_state").isNotNull())
    per = mart.groupBy("customer_state").agg(F.sum("total_orders").alias("orders"),
                                             F.avg("late_pct").alias("mean_late_pct")).where(F.col("orders") >= MIN_ORDERS)
    m = F.col("mean_late_pct")
    tier = (F.when(m < cuts[0], "low").when(m < cuts[1], "medium").when(m < cuts[2], "high").otherwise("critical"))
    return per.select("customer_state", "orders", "mean_late_pct", tier.alias("tier"))


def worst_states_series_report(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Monthly rows (20+ rows) of the ``k`` states with the highest pooled late rate."""
    mart = _delivery(spark, base_dir)
    _, states = pooled_rates(mart)
    worst = top_k(states, [F.desc("late_pct"), F.asc("customer_state")], k).select("customer_state")
    rows = mart.where(F.col("total_orders") >= MIN_ORDERS).join(worst, "customer_state", "left_semi")
    return rows.select("customer_state", "year", "month", "total_orders", "late_pct", "avg_score")


def delay_score_relation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state mean monthly late rate and score; Pearson and Spearman across states on every row."""
    mart = _delivery(spark, base_dir).where((F.col("total_orders") >= MIN_ORDERS) & F.col("customer_state").isNotNull())
    per = mart.groupBy("customer_state").agg(F.avg("late_pct").alias("mean_late_pct"),
                                             F.avg("avg_score").alias("mean_score"))
    pr = pearson(per, "mean_late_pct", "mean_score").select(F.col("n").alias("states"), "pearson_r", "pearson_p")
    sp = spearman(per, "mean_late_pct", "mean_score").select("spearman_rho", "spearman_p")
    stats = join_keys(pr, sp, [])
    out = join_keys(per, stats, [])
    return out.select("customer_state", "mean_late_pct", "mean_score", "states", "pearson_r", "pearson_p",
                      "spearman_rho", "spearman_p", strength_label(F.col("spearman_rho")).alias("strength"))


# ---------------------------------------------------------------- sales reports

def _sales(spark, base_dir):
    orders, lines, _ = load_marts(spark, base_dir)
    return sales_mart(orders, lines)


def sales_summary_report(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Orders and revenue per month, and the top ``k`` states by revenue with summed monthly customers."""
    mart = _sales(spark, base_dir)
    aggs = [F.sum("orders").alias("orders"), F.sum("revenue").cast(MONEY).alias("revenue"),
            F.sum("customers").alias("customer_months")]
    monthly = mart.groupBy("year", "month").agg(*aggs).select(
        F.lit("month").alias("scope"), "year", "month", F.lit(None).cast("string").alias("customer_state"),
        "orders", "revenue", "customer_months", money_per("revenue", "orders").alias("aov"))
    states = mart.groupBy("customer_state").agg(*aggs)
    states = top_k(states, [F.desc("revenue"), F.asc("customer_state")], k).select(
        F.lit("state").alias("scope"), F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"),
        "customer_state", "orders", "revenue", "customer_months",
        money_per("revenue", "orders").alias("aov"))
    return monthly.unionByName(states)


def like_for_like_growth_report(spark: SparkSession, base_dir: str, base_year: int = 2017, current_year: int = 2018,
                                months: tuple[int, int] = (1, 8)) -> DataFrame:
    """Revenue growth per state between the same months of two years, states present in both windows."""
    mart = _sales(spark, base_dir).where(F.col("month").between(*months))
    per = mart.groupBy("customer_state").agg(
        F.sum(F.when(F.col("year") == base_year, F.col("revenue"))).cast(MONEY).alias("base_revenue"),
        F.sum(F.when(F.col("year") == current_year, F.col("revenue"))).cast(MONEY).alias("current_revenue"))
    per = per.where(F.col("base_revenue").isNotNull() & F.col("current_revenue").isNotNull())
    total = per.agg(F.sum("base_revenue").cast(MONEY).alias("base_revenue"),
                    F.sum("current_revenue").cast(MONEY).alias("current_revenue")).where(
        F.col("base_revenue").isNotNull()).select(F.lit(None).cast("string").alias("customer_state"), "*")
    both = per.unionByName(total)
    growth = F.try_divide(F.col("current_revenue").cast("double"), F.col("base_revenue").cast("double"))
    return both.select("customer_state", "base_revenue", "current_revenue",
                       F.round(100.0 * (growth - 1.0), 2).alias("growth_pct"))


def top_states_with_other_report(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Revenue shares of the ``n`` top states and one 'Other' row for the rest."""
    mart = _sales(spark, base_dir)
    per = mart.groupBy("customer_state").agg(F.sum("revenue").alias("revenue"))
    top = top_k(per, [F.desc("revenue"), F.asc("customer_state")], n).select("customer_state", F.lit(True).alias("_top"))
    labelled = per.join(top, "customer_state", "left").select(
        F.when(F.col("_top"), F.col("customer_state")).otherwise(F.lit("Other")).alias("label"), "revenue")
    grouped = labelled.groupBy("label").agg(F.sum("revenue").cast(MONEY).alias("revenue"))
    return with_share(grouped, "revenue", "share_pct")


def hierarchical_aov_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """AOV by (year, state) with per-year subtotals and a grand total (a ROLLUP)."""
    mart = _sales(spark, base_dir)
    r = mart.rollup("year", "customer_state").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").cast(MONEY).alias("revenue"),
        F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "state").when(F.col("_gid") == 1, "year").otherwise("total")
    return r.select(level.alias("level"), "year", "customer_state", "orders", "revenue",
                    money_per("revenue", "orders").alias("aov"))


def state_order_value(mart: DataFrame, k: int = 15) -> DataFrame:
    """Average order value per customer state over all months, ranked, with the first ``k`` marked.

    States are ranked by whole cents per order, which gives equal values for equal averages.
    """
    per = mart.groupBy("customer_state").agg(F.sum("orders").alias("orders"), F.sum("revenue").cast(MONEY).alias("revenue"))
    exact = C.safe_div((F.col("revenue") * 100).cast("long"), "orders")
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last(exact), "customer_state"))  # one row per state
    return per.withColumn("aov_rank", rank).select(
        "customer_state", "orders", "revenue", money_per("revenue", "orders").alias("aov"), "aov_rank", (F.col("aov_rank") <= k).alias("top_15"))


def state_order_value_report(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, lines, _ = load_marts(spark, base_dir)
    return state_order_value(sales_mart(orders, lines))


def kpi_summary_report(spark: SparkSession, base_dir: str, months: tuple | None = None,
                       states: list[str] | None = None) -> DataFrame:
    """Revenue, AOV, orders, late share and mean score under optional (year, month) range and state filters.

    ``months`` is ((y0, m0), (y1, m1)) inclusive.  Late share and score are
    pooled over the joined delivery rows, i.e. weighted by rows.
    """
    orders, lines, reviews = load_marts(spark, base_dir)
    sales = sales_mart(orders, lines)
    rows = delivery_rows(orders, reviews)

    def filt(df):
        if months is not None:
            ym = F.col("year") * 100 + F.col("month")
            df = df.where(ym.between(months[0][0] * 100 + months[0][1], months[1][0] * 100 + months[1][1]))
        if states is not None:
            df = df.where(F.col("customer_state").isin(list(states)))
        return df

    s = filt(sales).agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("orders").alias("orders"))
    d = filt(rows).agg(C.pct(F.count_if("is_late"), F.count(F.lit(1)), None).alias("late_pct"),
                       F.avg("review_score").alias("avg_score"))
    out = join_keys(s, d, [])
    return out.select("revenue", "orders", money_per("revenue", "orders").alias("aov"),
                      "late_pct", "avg_score")


# ---------------------------------------------------------------- seller reports

def _sellers(spark, base_dir):
    orders, lines, reviews = load_marts(spark, base_dir)
    return seller_mart(orders, lines, reviews)


def seller_tiers(mart: DataFrame, min_orders: int = 5) -> DataFrame:
    s = F.col("avg_score")
    tier = (F.when(F.col("total_orders") < min_orders, "insufficient").when(s >= 4.5, "excellent")
            .when(s >= 4.0, "good").when(s >= 3.0, "average").otherwise("problematic"))
    return mart.select("seller_id", "seller_state", "total_orders", "avg_score", tier.alias("tier"))


def seller_tiers_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return seller_tiers(_sellers(spark, base_dir))


def seller_tier_summary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sellers per quality tier, as count and share of all sellers."""
    per = seller_tiers(_sellers(spark, base_dir)).groupBy("tier").agg(F.count(F.lit(1)).alias("sellers"))
    return with_share(per, "sellers", "share_pct", digits=None)


def problem_seller_share_report(spark: SparkSession, base_dir: str) -> DataFrame:
    tiers = seller_tiers(_sellers(spark, base_dir))
    per = tiers.groupBy("seller_state").agg(F.count(F.lit(1)).alias("sellers"),
                                            F.count_if(F.col("tier") == "problematic").alias("problematic"))
    return per.where(F.col("problematic") > 0).select("seller_state", "sellers", "problematic",
                                                      C.pct("problematic", "sellers").alias("share_pct"))


def score_by_volume_report(spark: SparkSession, base_dir: str, cuts=(5, 20, 50, 100)) -> DataFrame:
    """Mean, median, deviation and count of seller scores per review-volume band."""
    mart = _sellers(spark, base_dir)
    n = F.col("total_orders")
    labels = ["1-4", f"{cuts[0]}-{cuts[1] - 1}", f"{cuts[1]}-{cuts[2] - 1}", f"{cuts[2]}-{cuts[3] - 1}", f"{cuts[3]}+"]
    band = (F.when(n < cuts[0], labels[0]).when(n < cuts[1], labels[1]).when(n < cuts[2], labels[2])
            .when(n < cuts[3], labels[3]).otherwise(labels[4]))
    banded = mart.withColumn("band", band)
    per = banded.groupBy("band").agg(F.count(F.lit(1)).alias("sellers"), F.sum("total_orders").alias("orders"),
                                     F.avg("avg_score").alias("mean_score"), F.stddev_samp("avg_score").alias("std_score"))
    med = quantile_columns(banded, "avg_score", {"median_score": 0.5}, ["band"])
    return per.join(med, "band", "left").select("band", "sellers", "orders", "mean_score", "median_score", "std_score")


def negative_rate_by_state_report(spark: SparkSession, base_dir: str, min_orders: int = 5) -> DataFrame:
    mart = _sellers(spark, base_dir).where(F.col("total_orders") >= min_orders)
    return mart.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("sellers"), F.sum("total_orders").alias("orders"),
        F.round(F.avg("negative_rate"), 2).alias("mean_negative_rate"))


def critical_sellers_report(spark: SparkSession, base_dir: str, k: int = 10, min_orders: int = 10) -> DataFrame:
    mart = _sellers(spark, base_dir).where((F.col("total_orders") >= min_orders) & (F.col("avg_score") < 3))
    top = top_k(mart, [F.desc("total_orders"), F.asc("seller_id")], k)
    return top.select("rank", "seller_id", "seller_state", "total_orders", "avg_score", "negative_rate")


# ---------------------------------------------------------------- monitoring

def cell_label(year="year", month="month", state="customer_state"):
    """'year-month-state' text of a mart cell (month as two digits)."""
    return F.concat_ws("-", F.col(year).cast("string"), F.lpad(F.col(month).cast("string"), 2, "0"),
                       F.coalesce(F.col(state), F.lit("")))


def anomalous_cells_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suspicious mart cells under four named rules, one row per flagged cell."""
    orders, lines, reviews = load_marts(spark, base_dir)
    d = delivery_mart(orders, reviews)
    s = sales_mart(orders, lines)
    sel = seller_mart(orders, lines, reviews)
    f = F.lit(False)
    parts = [
        d.where(F.col("late_pct") == 100).select(F.lit("all_late").alias("rule"), cell_label().alias("cell"),
                                                 f.alias("small_sample")),
        d.where((F.col("late_orders") == 0) & (F.col("avg_score") < 3)).select(
            F.lit("never_late_low_score").alias("rule"), cell_label().alias("cell"), f.alias("small_sample")),
        s.where(F.col("aov") > 500).select(F.lit("high_aov").alias("rule"), cell_label().alias("cell"),
                                           (F.col("orders") < MIN_ORDERS).alias("small_sample")),
        sel.where((F.col("total_orders") == 1) & (F.col("avg_score") == 1)).select(
            F.lit("single_order_score_1").alias("rule"), F.col("seller_id").alias("cell"), f.alias("small_sample")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def threshold_alerts_report(spark: SparkSession, base_dir: str, late_pct: float = 15.0,
                            negative_rate: float = 30.0, min_orders: int = 10) -> DataFrame:
    orders, lines, reviews = load_marts(spark, base_dir)
    d = delivery_mart(orders, reviews).where(F.col("late_pct") > late_pct).select(
        F.lit("late_rate").alias("alert"), cell_label().alias("subject"), F.col("late_pct").alias("value"))
    s = seller_mart(orders, lines, reviews).where(
        (F.col("negative_rate") > negative_rate) & (F.col("total_orders") >= min_orders)).select(
        F.lit("negative_rate").alias("alert"), F.col("seller_id").alias("subject"), F.col("negative_rate").alias("value"))
    return d.unionByName(s)


def flag_min_support_report(spark: SparkSession, base_dir: str, state_min: int = MIN_ORDERS,
                            seller_min: int = 10) -> DataFrame:
    """Whether each state (delivery mart) and seller (seller mart) has enough rows to report."""
    orders, lines, reviews = load_marts(spark, base_dir)
    d = delivery_mart(orders, reviews).groupBy("customer_state").agg(F.sum("total_orders").alias("n")).select(
        F.lit("delivery").alias("mart"), F.col("customer_state").alias("group_value"), "n",
        (F.col("n") >= state_min).alias("supported"))
    s = seller_mart(orders, lines, reviews).select(
        F.lit("seller").alias("mart"), F.col("seller_id").alias("group_value"), F.col("total_orders").alias("n"),
        (F.col("total_orders") >= seller_min).alias("supported"))
    return d.unionByName(s)
