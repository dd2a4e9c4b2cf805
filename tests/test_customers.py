"""What customers do next: against SQL, plain counting and published table values."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kpiforge.functions.distributions import chi_square_sf
from kpiforge.plans import customers as K
from kpiforge.plans import customers_sql as S
from tests.compare import check_query

CASES = [("bought_together", K.bought_together_report, S.BOUGHT_TOGETHER_SQL), ("abandoned_carts", K.abandoned_carts_table, S.ABANDONED_CARTS_SQL),
         ("unpaid_checkouts", K.unpaid_checkouts_report, S.UNPAID_CHECKOUTS_SQL), ("revenue_drivers", K.revenue_drivers_report, S.REVENUE_DRIVERS_SQL)]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, odd_dir, name, fn, sql):
    check_query(spark, sf001, fn, sql)
    check_query(spark, odd_dir, fn, sql)


def ranked_right(scored: pd.DataFrame) -> float:
    """Share of pairs of a positive and a negative in which the positive scores higher, ties counting half."""
    ranks = scored["score"].rank()
    hits = scored["label"]
    n = hits.sum()
    return (ranks[hits].sum() - n * (n + 1) / 2) / (n * (len(hits) - n))


def test_likely_buyers_score_higher(spark, data_root):
    found = K.purchase_propensity_report(spark, f"{data_root}/sf0.1").toPandas().rename(columns={"bought": "label"})
    assert found["user_id"].is_unique and found["score"].between(0, 1).all() and found["label"].sum() > 100
    assert ranked_right(found) > 0.65


def test_later_rows_change_no_score(spark, sf001, tmp_path):
    """Without what happened from the cutoff on, users get the same scores."""
    cutoff = F.lit("2024-10-01 00:00:00").cast("timestamp_ntz")
    for table, time in (("app_users", "registration_date"), ("app_events", "event_time"), ("purchases", "order_date")):
        spark.read.parquet(f"{sf001}/{table}.parquet").where(F.col(time) < cutoff).repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    before = {r.user_id: r.score for r in K.purchase_propensity_report(spark, str(tmp_path)).collect()}
    after = {r.user_id: r.score for r in K.purchase_propensity_report(spark, sf001).collect()}
    assert before == after and len(before) > 50


def test_pairs_of_a_huge_order(spark):
    """Orders of up to 10,000 products give the pairs that plain counting gives."""
    chance = random.Random(1)
    orders = {i: chance.sample(range(40), chance.randrange(1, 9)) for i in range(200)} | {999: range(300)}
    rows = [(i, p) for i, products in orders.items() for p in products]
    found = {(r.product_a, r.product_b): r.orders for r in K.product_pairs(spark.createDataFrame(rows, "order_id long, product_id long"), 16).collect()}
    true: dict = {}
    for products in orders.values():
        for pair in itertools.combinations(sorted(products), 2):
            true[pair] = true.get(pair, 0) + 1
    assert found == true
    huge = spark.range(10_000).select(F.lit(1).alias("order_id"), F.col("id").alias("product_id"))
    assert K.product_pairs(huge).agg(F.sum("orders"), F.max("orders")).first()[:] == (10_000 * 9_999 // 2, 1)


def test_chi_square_tail_equals_table_values(spark):
    table = [(3.841458820694124, 1, 0.05), (6.634896601021213, 1, 0.01), (11.070497693516351, 5, 0.05), (2.705543454095404, 1, 0.1), (29.58829844507442, 10, 0.001), (9.341817765, 10, 0.5), (0.0, 3, 1.0)]
    found = spark.createDataFrame(table, "x double, df long, p double").select(chi_square_sf("x", "df").alias("found"), "p").collect()
    assert all(abs(r.found - r.p) < 1e-9 for r in found)


def test_segments(spark):
    """A hand-worked table of two segments, and dimensions in which nothing can be tested."""
    cells = {("a", "x"): (40, 10), ("a", "y"): (60, 30), ("one", "x"): (5, 2), ("none", "x"): (5, 0), ("none", "y"): (5, 0), ("all", "x"): (3, 3), ("all", "y"): (4, 4), ("a", None): (9, 9)}
    rows = [(d, s, i < x) for (d, s), (n, x) in cells.items() for i in range(n)]
    found = {r.dimension: r for r in K.segment_conversion_test(spark.createDataFrame(rows, "dimension string, segment string, is_paying boolean"), ["a", "one", "none", "all", "empty"]).collect()}
    assert found["a"][1:4] == (2, 100, 40) and found["a"].df == 1
    expected = np.array([[16, 24], [24, 36]])
    assert abs(found["a"].chi2 - ((np.array([[10, 30], [30, 30]]) - expected) ** 2 / expected).sum()) < 1e-9
    assert abs(found["a"].p_value - 0.01241933) < 1e-7 and found["a"].significant
    assert all(found[d][4:] == (None,) * 4 for d in ("one", "none", "all", "empty")) and found["empty"][1:4] == (0, 0, 0)


def test_segment_report(spark, sf001):
    rows = {r.dimension: r for r in K.segment_conversion_test_report(spark, sf001).collect()}
    assert set(rows) == {"acq_channel", "region", "buyer_segment", "device"} and all(r.segments > 1 and r.users > r.payers > 0 for r in rows.values())


def test_revenue_parts_add_up(spark):
    rows = [(dt.date(2024, 1, 1), 10, 4, 5, 50.0), (dt.date(2024, 2, 1), 12, 3, 6, 80.0), (dt.date(2024, 3, 1), 12, 3, 6, 80.0), (dt.date(2024, 5, 1), 9, 0, 0, 0.0), (dt.date(2024, 6, 1), 9, 1, 1, 3.0)]
    found = K.revenue_drivers(spark.createDataFrame(rows, "month date, active_users long, payers long, orders long, revenue double")).orderBy("month").collect()
    assert abs(sum(found[1][3:]) - 30) < 1e-9 and found[2][2:] == (0.0,) * 5
    assert found[0][2:] == (None,) * 5 and found[3][2:] == (None,) * 5 and found[4][2] == 3.0 and found[4][3:] == (None,) * 4
