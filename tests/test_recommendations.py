"""Recommendations against a list of best-sellers, and for users whose groups share no product."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from kpiforge.plans import recommendations as R


def test_as_many_hits_as_best_sellers(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = R.product_recommendations_report(spark, folder).toPandas()
    bought = spark.read.parquet(f"{folder}/purchases.parquet").where("order_date >= '2024-01-01' AND order_date < '2024-12-30'").select("user_id", "product_id", (F.col("order_date") >= "2024-10-01").alias("later")).distinct().toPandas()
    catalog = set(spark.read.parquet(f"{folder}/catalog.parquet").toPandas()["product_id"])
    before, after = ({tuple(x) for x in bought.loc[bought["later"] == later, ["user_id", "product_id"]].to_numpy().tolist()} for later in (False, True))
    pairs = {(u, p) for u, p in zip(found["user_id"], found["product_id"], strict=True)}
    assert len(pairs) == len(found) == 10 * found["user_id"].nunique() and not pairs & before and {p for _, p in pairs} <= catalog
    counts = bought[~bought["later"] & bought["product_id"].isin(catalog)].groupby("product_id")["user_id"].nunique()
    best = set(counts.sort_values(ascending=False).index[:10])
    users = set(found["user_id"])
    plain = {u for u, p in after - before if p in best and u in users}
    assert len({u for u, _ in (after - before) & pairs}) >= 0.9 * len(plain)


def test_groups_keep_to_their_own_products(spark):
    """Made-up users of a large and a small group; the small one's users have seen two products each."""
    chance = random.Random(2)
    seen = [(u, chance.randrange(40)) for u in range(400) for _ in range(5)] + [(u, 100 + chance.randrange(30)) for u in range(1000, 1060) for _ in range(2)]
    views = spark.createDataFrame(seen, "user_id long, product_id long")
    users = spark.createDataFrame([(u,) for u in [*range(400), *range(1000, 1060), 5000]], "user_id long")
    catalog = spark.createDataFrame([(p,) for p in range(130)], "product_id long")
    bought = views.where("user_id % 3 = 0")
    rows = R.recommend(users, views, bought, catalog).toPandas()
    own = [(p < 40) == (u < 1000) and p not in range(40, 100) for u, p in zip(rows["user_id"], rows["product_id"], strict=True) if u != 5000]
    assert sum(own) >= 0.9 * len(own) and (rows.groupby("user_id")["position"].max() == 10).all() and rows["user_id"].nunique() == 461


def test_heavy_buyers_get_what_is_left(spark):
    catalog = spark.createDataFrame([(p,) for p in range(15)], "product_id long")
    bought = spark.createDataFrame([(1, p) for p in range(12)], "user_id long, product_id long")
    rows = R.recommend(spark.createDataFrame([(1,), (2,)], "user_id long"), bought.limit(0), bought, catalog).toPandas()
    assert set(rows.loc[rows["user_id"] == 1, "product_id"]) == {12, 13, 14} and (rows["user_id"] == 2).sum() == 10


def test_more_lists_take_more_tasks(spark, monkeypatch):
    """Made-up users who have all seen one product, and each another one; tasks are cut smaller than usual."""
    seen = spark.range(3000).select(F.col("id").alias("user_id"), F.explode(F.array(F.lit(0).cast("long"), 1 + F.col("id") % 30)).alias("product_id"))
    users, bought, catalog = spark.range(3000).toDF("user_id"), seen.where("user_id % 3 = 0"), spark.range(40).toDF("product_id")
    usual = R.recommend(users, seen, bought, catalog)
    monkeypatch.setattr(R, "LISTS_A_TASK", 500, raising=False)
    rows = R.recommend(users, seen, bought, catalog)
    assert rows.groupBy(F.spark_partition_id().alias("task")).count().count() >= 9000 // 500
    assert rows.count() == 30_000 and rows.exceptAll(usual).isEmpty()
