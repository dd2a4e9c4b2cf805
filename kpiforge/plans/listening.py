"""Audiobook listening service: audience, retention, subscription value and city comparison.

Input is ``book_usage``, one listening record per user, title and day (the
day as ISO text).  Identical records are counted once where the report says
so; hours outside the valid range are handled per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions import columns as C
from kpiforge.operators.joins import join_keys
from kpiforge.operators.reshape import top_k
from kpiforge.operators.stats import two_sample_tests
from kpiforge.sources import read_table

FEE = 399.0                               # monthly subscription fee
CITIES = ("Lakeside", "Harborview")      # the two main cities, sample 1 and sample 2


def usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "book_usage").withColumn("day", C.parse_date("msk_business_dt_str"))


def distinct_usage(df: DataFrame) -> DataFrame:
    """Identical records once (all columns, the topic list included)."""
    return df.distinct()


def top_by_audience_report(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Top ``k`` authors and titles by distinct listeners (grouped by name text, not by id)."""
    rows = usage(spark, base_dir).where(F.col("hours") > 0)
    author = rows.groupBy(F.col("main_author_name").alias("label")).agg(
        F.count_distinct("puid").alias("listeners"), F.sum("hours").alias("hours"))
    title_label = F.concat_ws(" | ", F.col("main_content_name"),
                              F.array_join("published_topic_title_list", ", "), F.col("main_author_name"))
    title = rows.groupBy("main_content_name", F.array_join("published_topic_title_list", ", ").alias("_topics"),
                         "main_author_name").agg(F.count_distinct("puid").alias("listeners"),
                                                 F.sum("hours").alias("hours"))
    title = title.select(F.concat_ws(" | ", "main_content_name", "_topics", "main_author_name").alias("label"),
                         "listeners", "hours")
    del title_label
    order = [F.desc("listeners"), F.asc("label")]
    a = top_k(author, order, k).select(F.lit("author").alias("dimension"), "rank", "label", "listeners", "hours")
    t = top_k(title, order, k).select(F.lit("title").alias("dimension"), "rank", "label", "listeners", "hours")
    return a.unionByName(t)


def hours_per_user_city(df: DataFrame) -> DataFrame:
    """Total hours per (city, user) for the two main cities; NULL hours count as 0."""
    rows = distinct_usage(df).where(F.col("usage_geo_id_name").isin(*CITIES))
    return rows.groupBy(F.col("usage_geo_id_name").alias("city"), "puid").agg(
        F.sum(F.coalesce(F.col("hours"), F.lit(0.0))).alias("hours"))


def usage_per_user_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return hours_per_user_city(usage(spark, base_dir))


def listening_city_test_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-sided Welch and Mann-Whitney tests that Lakeside users listen more than Harborview users.

    Users present in both cities are removed before testing.
    """
    per = hours_per_user_city(usage(spark, base_dir))
    both = per.groupBy("puid").agg(F.count_distinct("city").alias("_c")).where(F.col("_c") > 1).select("puid")
    single = per.join(both, "puid", "left_anti")
    return two_sample_tests(single, "city", "hours", CITIES[0], CITIES[1])


def retention_daily_report(spark: SparkSession, base_dir: str, start_day: str = "2024-12-01") -> DataFrame:
    """Of the users active on ``start_day``, how many are active on each later day up to the last date."""
    rows = usage(spark, base_dir)
    active = rows.where(F.col("hours") > 0).select("puid", "day").distinct()
    cohort = active.where(F.col("day") == F.lit(start_day).cast("date")).select("puid")
    size = cohort.agg(F.count(F.lit(1)).alias("_size"))
    last = rows.agg(F.max("day").alias("_last"))
    days = last.select(F.explode(F.sequence(F.lit(start_day).cast("date"), F.col("_last"))).alias("day"))
    per_day = active.join(cohort, "puid", "left_semi").groupBy("day").agg(
        F.count(F.lit(1)).alias("active_cohort_users"))
    out = join_keys(days.join(per_day, "day", "left"), size, [])
    n = F.coalesce(F.col("active_cohort_users"), F.lit(0)).cast("long")
    return out.select("day", n.alias("active_cohort_users"), F.round(F.try_divide(n, F.col("_size")), 2).alias("retention"))


def subscription_ltv_report(spark: SparkSession, base_dir: str, fee: float = FEE) -> DataFrame:
    """Per city: users and mean fee x distinct active months per user (2 places)."""
    rows = usage(spark, base_dir).where(F.col("hours") > 0)
    per_user = rows.groupBy(F.col("usage_geo_id_name").alias("city"), "puid").agg(
        F.count_distinct(F.trunc("day", "month")).alias("_months"))
    return per_user.groupBy("city").agg(F.count(F.lit(1)).alias("users"),
                                        F.round(F.avg(F.col("_months") * F.lit(fee)), 2).alias("avg_ltv"))


def revenue_per_usage_hour_report(spark: SparkSession, base_dir: str, fee: float = FEE) -> DataFrame:
    """Monthly listeners, hours and subscription revenue per listened hour (2 places)."""
    rows = distinct_usage(usage(spark, base_dir)).where(F.col("hours").isNotNull())
    per = rows.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.count_distinct(F.when(F.col("hours") > 0, F.col("puid"))).alias("mau"), F.sum("hours").alias("_h"))
    return per.select("month", "mau", F.round("_h", 2).alias("hours"),
                      F.round(F.try_divide(F.col("mau") * F.lit(fee), F.when(F.col("_h") != 0, F.col("_h"))), 2)
                      .alias("revenue_per_hour"))


def usage_activity_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listener: active days, titles and hours; users and means per activity band."""
    rows = distinct_usage(usage(spark, base_dir)).where(F.col("hours") > 0)
    per = rows.groupBy("puid").agg(F.count_distinct("day").alias("_days"),
                                   F.count_distinct("main_content_id").alias("_titles"), F.sum("hours").alias("_hours"))
    d = F.col("_days")
    band = F.when(d == 1, "1").when(d <= 4, "2-4").when(d <= 14, "5-14").otherwise("15+")
    return per.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("users"), F.avg("_hours").alias("avg_hours"),
                                               F.avg("_titles").alias("avg_titles"))
