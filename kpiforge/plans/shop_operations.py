"""Running the second shop: a checked rebuild of its marts, and orders likely to arrive late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions import columns as C
from kpiforge.operators.scorecard import fit_scorecard, log_band, with_score
from kpiforge.plans import commerce as K
from kpiforge.session import dataset_slot
from kpiforge.sources import read_table, write_table

MART_KEYS = {"delivery_mart": ["year", "month", "customer_state"], "sales_mart": ["year", "month", "customer_state"], "seller_mart": ["seller_id"]}
RISK_CUTOFF = "2018-07-01"
RISK_ATTRIBUTES = ["promised_days", "customer_state", "seller_state", "seller_id", "same_state", "weekday", "hours", "line_band", "price_band", "freight_band"]


# ---------------------------------------------------------------- refresh

def _outside(columns: list[str], low: float, high: float) -> Column:
    wrong = F.lit(False)
    for c in columns:
        wrong |= F.coalesce(~F.col(c).between(low, high), F.lit(False))
    return wrong


def mart_rules(name: str) -> dict[str, Column]:
    """Conditions that no row of a mart may meet."""
    if name == "sales_mart":
        return {"no_revenue": (F.col("orders") > 0) & (F.col("revenue") == 0), "aov_mismatch": F.abs(F.col("aov") - F.col("revenue") / F.col("orders")) > 0.01}
    rates = ["late_pct"] if name == "delivery_mart" else ["negative_rate", "positive_rate"]
    return {"score_range": _outside(["avg_score"], 1, 5), "rate_range": _outside(rates, 0, 100)}


def check_mart(mart: DataFrame, name: str) -> DataFrame:
    """How many rows of a mart repeat a key or break a rule: item, rows."""
    rules = mart_rules(name)
    repeated = mart.groupBy(*MART_KEYS[name]).agg(F.count("*").alias("n")).agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("rows"))
    counted = mart.agg(*[F.count_if(broken).alias(item) for item, broken in rules.items()])
    cells = F.explode(F.array(*[F.struct(F.lit(item).alias("item"), F.col(item).alias("rows")) for item in rules]))
    return repeated.select(F.lit("duplicate_key").alias("item"), "rows").unionByName(counted.select(cells.alias("c")).select("c.*"))


def faulty_rows(orders: DataFrame, lines: DataFrame, reviews: DataFrame) -> dict[str, tuple[list[str], DataFrame]]:
    """Per source table, the faults looked for and the faulty rows with their ``reason``; a row with two faults stands there twice."""
    known = orders.select("order_id")

    def unknown_order(rows: DataFrame) -> DataFrame:
        return rows.join(known, "order_id", "left_anti").select(*rows.columns, F.lit("unknown_order").alias("reason"))

    score = C.trim_ws("review_score")
    bad_score = reviews.where(~F.coalesce(score.rlike("^[1-5]$"), F.lit(False))).withColumn("reason", F.lit("bad_score"))
    undated = orders.where((F.col("order_status") == K.DELIVERED) & (F.coalesce("order_delivered_customer_date", F.lit("")) == "")).withColumn("reason", F.lit("no_delivery_date"))
    return {"shop_lines": (["unknown_order"], unknown_order(lines)), "shop_reviews": (["unknown_order", "bad_score"], unknown_order(reviews).unionByName(bad_score)),
            "shop_orders": (["no_delivery_date"], undated)}


def shop_refresh(orders: DataFrame, lines: DataFrame, reviews: DataFrame, out_root: str) -> DataFrame:
    """Write the three marts and the faulty source rows under ``out_root``; report rows written, in violation and set aside.

    The marts count faulty rows as they always did.  Every table is replaced as a whole, so a rerun
    gives the same tables.
    """
    marts = {"delivery_mart": K.delivery_mart(orders, reviews), "sales_mart": K.sales_mart(orders, lines), "seller_mart": K.seller_mart(orders, lines, reviews)}
    report = []
    for name, mart in marts.items():
        written = write_table(mart, f"{out_root}/{name}")
        report.append(written.agg(F.count("*").alias("rows")).select(F.lit("written").alias("stage"), F.lit(name).alias("table_name"), F.lit("rows").alias("item"), "rows"))
        report.append(check_mart(written, name).select(F.lit("check").alias("stage"), F.lit(name).alias("table_name"), "item", "rows"))
    for name, (reasons, rows) in faulty_rows(orders, lines, reviews).items():
        aside = write_table(rows, f"{out_root}/quarantine/{name}")
        counted = aside.agg(*[F.count_if(F.col("reason") == reason).alias(reason) for reason in reasons])
        cells = F.explode(F.array(*[F.struct(F.lit(reason).alias("item"), F.col(reason).alias("rows")) for reason in reasons]))
        report.append(counted.select(cells.alias("c")).select(F.lit("quarantine").alias("stage"), F.lit(name).alias("table_name"), "c.*"))
    out = report[0]
    for rows in report[1:]:
        out = out.unionByName(rows)
    return out


def shop_refresh_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the second shop's marts, check them and set faulty source rows aside."""
    return shop_refresh(*K.load_marts(spark, base_dir), dataset_slot(spark, "shop_refresh", base_dir))


# ---------------------------------------------------------------- late deliveries

def order_attributes(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """What is known of an order when it is placed, in bands; the seller is the first line's."""
    first = F.min_by(F.struct("seller_id", "seller_state"), F.struct("order_item_id", "seller_id")).alias("seller")
    per = lines.groupBy("order_id").agg(first, F.count("*").alias("lines"), F.sum("price").cast("double").alias("price"), F.sum("freight_value").cast("double").alias("freight"))
    rows = K.parsed_orders(orders).join(per, "order_id", "left")
    placed = F.col("purchased_at")
    return rows.select("order_id", "purchased_at", "delivered_at", "estimated_at", F.least(C.elapsed_days("purchased_at", "estimated_at"), F.lit(90)).alias("promised_days"),
                       "customer_state", "seller.seller_state", "seller.seller_id", (F.col("customer_state") == F.col("seller.seller_state")).alias("same_state"),
                       F.dayofweek(placed).alias("weekday"), F.floor(F.hour(placed) / 6).alias("hours"), log_band("lines").alias("line_band"),
                       log_band("price").alias("price_band"), log_band("freight").alias("freight_band"))


def late_delivery_risk(orders: DataFrame, lines: DataFrame, cutoff: str = RISK_CUTOFF) -> DataFrame:
    """How likely each order placed from the cutoff on is to arrive after its estimated date: order_id, score.

    A scorecard learns from the orders that were delivered before the cutoff.  Status and delivery
    of later orders are never looked at.
    """
    rows, day = order_attributes(orders, lines), F.lit(f"{cutoff} 00:00:00").cast("timestamp_ntz")
    known = rows.where((F.col("purchased_at") < day) & (F.col("delivered_at") < day) & F.col("estimated_at").isNotNull())
    card = fit_scorecard(known.withColumn("late", F.col("delivered_at") > F.col("estimated_at")), "late", RISK_ATTRIBUTES)
    return with_score(rows.where(F.col("purchased_at") >= day), card, RISK_ATTRIBUTES).select("order_id", "score")


def late_delivery_risk_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """New orders with their risk of a late delivery, to warn customers early."""
    return late_delivery_risk(read_table(spark, base_dir, "shop_orders"), read_table(spark, base_dir, "shop_lines"))
