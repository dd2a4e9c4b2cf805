"""The shop's refresh, delivery risks, effect sizes and time to sale: against SQL and direct computation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiforge.operators.stats import welch_test
from kpiforge.plans import experiments
from kpiforge.plans import shop_operations as O
from tests.test_customers import ranked_right


def test_each_fault_is_set_aside_and_a_rerun_changes_nothing(spark, tmp_path):
    """Made-up orders of which each source fault has a row."""
    day = "2018-01-05 10:00:00"
    orders = spark.createDataFrame([("o1", "c", "AA", "delivered", day, day, day), ("o2", "c", "AA", "delivered", day, "", day), ("o3", "c", "AA", "delivered", day, None, day), ("o4", "c", "AA", "shipped", day, "", day)],
                                   "order_id string, customer_id string, customer_state string, order_status string, order_purchase_timestamp string, order_delivered_customer_date string, order_estimated_delivery_date string")
    lines = spark.createDataFrame([("o1", 1, "s", "AA"), ("O1", 1, "s", "AA"), ("o9", 1, "s", "AA")], "order_id string, order_item_id int, seller_id string, seller_state string")
    lines = lines.select("*", F.lit("0.00").cast("decimal(18,2)").alias("price"), F.lit("0.00").cast("decimal(18,2)").alias("freight_value"))
    reviews = spark.createDataFrame([("r1", "o1", " 4"), ("r2", "o1", "five"), ("r3", "o8", None), ("r4", "o8", "5")], "review_id string, order_id string, review_score string")
    reviews = reviews.select("*", F.lit(day).alias("review_creation_date"), F.lit(day).alias("review_answer_timestamp"))
    runs = []
    for _ in range(2):
        report = {tuple(r[:3]): r.rows for r in O.shop_refresh(orders, lines, reviews, str(tmp_path)).collect()}
        aside = {name: sorted(map(str, spark.read.parquet(f"{tmp_path}/quarantine/{name}").collect())) for name in ("shop_lines", "shop_reviews", "shop_orders")}
        runs.append((report, aside))
    report, aside = runs[0]
    assert runs[0] == runs[1] and len(report) == 16
    assert {k[1:]: n for k, n in report.items() if k[0] == "quarantine"} == {("shop_lines", "unknown_order"): 2, ("shop_reviews", "unknown_order"): 2, ("shop_reviews", "bad_score"): 2, ("shop_orders", "no_delivery_date"): 2}
    assert report["check", "sales_mart", "no_revenue"] == 1 and report["check", "delivery_mart", "duplicate_key"] == 0 and [len(x) for x in aside.values()] == [2, 4, 2]


def test_broken_mart_rows_are_counted(spark):
    rows = spark.createDataFrame([(2018, 1, None, 6.0, 50.0), (2018, 1, None, 3.0, 101.0), (2018, 2, "AA", None, None)], "year int, month int, customer_state string, avg_score double, late_pct double")
    assert {r.item: r.rows for r in O.check_mart(rows, "delivery_mart").collect()} == {"duplicate_key": 1, "score_range": 1, "rate_range": 1}


def test_late_orders_score_higher_and_later_facts_change_nothing(spark, data_root):
    orders, lines = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("shop_orders", "shop_lines"))
    scored = O.late_delivery_risk(orders, lines)
    late = orders.where("order_status = 'delivered' AND order_delivered_customer_date <> ''").select("order_id", (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("label"))
    found = scored.join(late, "order_id").toPandas()
    assert scored.count() == orders.where("order_purchase_timestamp >= '2018-07-01'").count() and ranked_right(found) > 0.7
    unknown = F.when(F.col("order_delivered_customer_date") < "2018-07-01", F.col("order_delivered_customer_date")).otherwise("")
    hidden = orders.withColumn("order_delivered_customer_date", unknown).withColumn("order_status", F.when(F.col("order_purchase_timestamp") < "2018-07-01", F.col("order_status")).otherwise("created"))
    assert {tuple(r) for r in O.late_delivery_risk(hidden.repartition(5), lines).collect()} == {tuple(r) for r in scored.collect()}


def test_pre_test_check(spark, sf001):
    """Both tests of the report equal direct computation."""
    found = experiments.pre_test_check_report(spark, sf001).first()
    users = experiments.experiment_user_metrics(spark.read.parquet(f"{sf001}/test_assignments.parquet"), spark.read.parquet(f"{sf001}/purchases.parquet"), "bonus_points", ("2024-10-08", "2024-11-04")).toPandas()
    a, b = (users[users["arm"] == arm] for arm in "AB")
    p = users["purchased"].mean()
    z = (b["purchased"].mean() - a["purchased"].mean()) / np.sqrt(p * (1 - p) * (1 / len(a) + 1 / len(b)))
    t = (b["revenue"].mean() - a["revenue"].mean()) / np.sqrt(a["revenue"].var() / len(a) + b["revenue"].var() / len(b))
    assert (found.users_a, found.users_b, found.buyers_a, found.buyers_b) == (len(a), len(b), a["purchased"].sum(), b["purchased"].sum())
    assert abs(found.z - z) < 1e-9 and abs(found.t - t) < 1e-9 and found.balanced == (min(found.z_p_value, found.t_p_value) >= 0.05)


def test_welch_p_value(spark):
    """Equal samples but for a shift: t = -1 with 8 degrees of freedom has a two-sided p of 0.3466 (table value)."""
    rows = [(s, x + d) for s, d in (("A", 0.0), ("B", 1.0)) for x in (1.0, 2.0, 3.0, 4.0, 5.0)]
    found = welch_test(spark.createDataFrame(rows, "arm string, x double"), "arm", "x", "A", "B").first()
    assert abs(found.welch_t + 1) < 1e-12 and abs(found.welch_p - 0.34659350708733416) < 1e-9
    assert welch_test(spark.createDataFrame(rows[:6], "arm string, x double"), "arm", "x", "A", "B").first()[4:] == (None, None)
