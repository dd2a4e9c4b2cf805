"""Product recommendations for every user of the app, from what users looked at and bought together.

Each product has a list of products that the same users were interested in, directly or over one
product between.  Within the list they are ranked by the chance that its users also want them, drawn
towards overall popularity where few users back it.  A user's recommendations add up the lists of
the products in their own history; who has none, or too short lists, gets the most bought products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions import columns as C
from kpiforge.operators.joins import join_evenly
from kpiforge.operators.reshape import top_k_per_group
from kpiforge.plans import marketplace as M
from kpiforge.plans.customers import product_pairs
from kpiforge.session import materialize
from kpiforge.sources import read_table

CUTOFF, LENGTH = "2024-10-01", 10
#: Products on the list of each product, and users' worth of overall popularity in every chance.
NEIGHBOURS, PRIOR_USERS = 60, 50.0
#: Lists that one task opens; each holds up to NEIGHBOURS products.
LISTS_A_TASK = 30_000


def related_products(history: DataFrame, popularity: DataFrame) -> DataFrame:
    """The list of each product: product_id, other, chance.

    ``history`` has each user and product once, ``popularity`` the share of buyers of each product
    that may be recommended.
    """
    pairs = product_pairs(history.select(F.col("user_id").alias("order_id"), "product_id"))
    both = pairs.toDF("product_id", "other", "users").unionByName(pairs.select(F.col("product_b").alias("product_id"), F.col("product_a").alias("other"), F.col("orders").alias("users")))
    interest = history.groupBy("product_id").agg(F.count("*").alias("n"))
    chance = (F.coalesce("users", F.lit(0)) + PRIOR_USERS * F.col("share")) / (F.col("n") + PRIOR_USERS)

    def ranked(rows: DataFrame) -> DataFrame:
        rows = rows.join(interest, "product_id").join(popularity.select(F.col("product_id").alias("other"), "share"), "other").withColumn("chance", chance)
        return top_k_per_group(rows, "product_id", [F.desc("chance"), F.asc("other")], NEIGHBOURS).select("product_id", "other", "users", "chance")

    near = materialize(ranked(both))
    over = near.select("product_id", F.col("other").alias("between")).join(near.select(F.col("product_id").alias("between"), "other"), "between").where("product_id <> other")
    far = over.select("product_id", "other").distinct().join(near.select("product_id", "other"), ["product_id", "other"], "left_anti").withColumn("users", F.lit(None).cast("long"))
    return ranked(near.select("product_id", "other", "users").unionByName(far.select("product_id", "other", "users"))).select("product_id", "other", "chance")


def recommend(users: DataFrame, viewed: DataFrame, bought: DataFrame, catalog: DataFrame, k: int = LENGTH) -> DataFrame:
    """The ``k`` best products for each user, none of them bought before: user_id, position, product_id.

    ``viewed`` and ``bought`` hold user_id and product_id; users get fewer products only if none are left.
    """
    bought = bought.select("user_id", "product_id").distinct()
    buyers = catalog.select("product_id").distinct().join(bought.groupBy("product_id").agg(F.count("*").alias("buyers")), "product_id", "left").fillna({"buyers": 0})
    everyone = F.broadcast(bought.agg(F.greatest(F.count_distinct("user_id"), F.lit(1)).alias("all")))  # one row
    # one row per catalogue product
    popularity = materialize(buyers.join(everyone).select("product_id", (F.col("buyers") / F.col("all")).alias("share"),
                                                          F.row_number().over(Window.orderBy(F.desc("buyers"), "product_id")).alias("place")))
    history = materialize(viewed.select("user_id", "product_id").union(bought).where("product_id IS NOT NULL").distinct())
    # what users choose from: the products related to each product, and the most bought ones by k; those are below any related one
    related = related_products(history, popularity).groupBy(F.lit(False).alias("common"), F.col("product_id").alias("list")).agg(F.collect_list(F.struct(F.col("other").alias("product_id"), "chance")).alias("offers"))
    common = popularity.groupBy(F.lit(True).alias("common"), F.floor((F.col("place") - 1) / k).alias("list")).agg(F.collect_list(F.struct("product_id", (F.col("share") - 2).alias("chance"))).alias("offers"))
    # as many of the most bought products as can't all have been bought already
    many = users.join(bought.groupBy("user_id").agg(F.count("*").alias("had")), "user_id", "left")
    many = many.select("user_id", F.lit(True).alias("common"), F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.coalesce("had", F.lit(0)) / k))).alias("list"))
    own = history.join(users, "user_id", "left_semi").select("user_id", F.lit(False).alias("common"), F.col("product_id").alias("list"))
    wanted = materialize(own.unionByName(many))
    tasks = 1 + wanted.count() // LISTS_A_TASK
    offers = join_evenly(wanted, related.unionByName(common), ["common", "list"], "user_id", LISTS_A_TASK, tasks).select("user_id", "offers")
    # products without a chance, as they were bought before
    had = bought.dropna().select("user_id", F.array(F.struct("product_id", F.lit(None).cast("double").alias("chance"))).alias("offers"))
    # lists are opened only where all those of a user meet
    rows = offers.unionByName(had).repartition(tasks, "user_id").select("user_id", F.inline("offers")).groupBy("user_id", "product_id").agg(
        F.coalesce(F.sum(F.when(F.col("chance") >= 0, F.col("chance"))), F.max("chance")).alias("chance"), F.count_if(F.col("chance").isNull()).alias("had")).where("had = 0")
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("chance"), "product_id"))
    return rows.withColumn("position", place).where(F.col("position") <= k).select("user_id", "position", "product_id")


def product_recommendations_report(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF, k: int = LENGTH) -> DataFrame:
    """``k`` products for each user registered before the cutoff, for personalised mailings; later rows change nothing."""
    day = F.lit(f"{cutoff} 00:00:00").cast("timestamp_ntz")
    users = read_table(spark, base_dir, "app_users").where((F.col("registration_date") < day) & (F.col("user_id") != M.LOAD_TEST_USER)).select("user_id")
    viewed = M.year_of_events(read_table(spark, base_dir, "app_events")).where((F.col("event_time") < day) & F.col("product_id").isNotNull())
    bought = read_table(spark, base_dir, "purchases").where(C.year_range("order_date", M.REPORT_YEAR) & (F.col("order_date") < day))
    return recommend(users, viewed, bought, read_table(spark, base_dir, "catalog"), k)
