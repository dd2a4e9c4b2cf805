"""Startup funding register: cleaning, market tiers, IQR outliers and funding dynamics.

The raw register is dirty text (grouped money, impossible dates, ragged
market names).  :func:`clean_funding` parses it once; tiers and outlier
fences are grouped aggregations joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions import columns as C
from kpiforge.operators.joins import join_keys
from kpiforge.operators.outliers import mask_iqr
from kpiforge.operators.ranking import quantile_columns
from kpiforge.operators.reshape import top_k, unpivot_columns, with_share
from kpiforge.session import dataset_slot
from kpiforge.sources import read_table, write_table
from kpiforge.sources.tables import FUNDING_TYPES

UNKNOWN_MARKET = "Unknown"
MASS_ABOVE, MID_FROM = 120, 35          # company-count cuts of the market tiers
IQR_K = 1.5
MIN_YEAR_ROUNDS = 50
DATE_COLUMNS = ["founded_at", "first_funding_at", "mid_funding_at", "last_funding_at"]
OUTPUT_COLUMNS = ["name", "market", "category_list", "status", "country_code", "funding_total_usd",
                  "funding_rounds", "founded_at", "first_funding_at", "mid_funding_at", "last_funding_at"]


def clean_funding(raw: DataFrame) -> DataFrame:
    """Parse, normalise and deduplicate the register; drop unfunded and undated companies.

    Money loses grouping commas and spaces (text like '-' becomes NULL);
    dates are ISO, NULL when invalid or before 1900; market is trimmed and
    title-cased ('Unknown' when missing); category lists lose edge pipes.
    A missing mid funding date is imputed as the midpoint of the first and
    last dates, truncated to the day.
    """
    return clean_funding_steps(raw)[-1][1]


def clean_funding_steps(raw: DataFrame) -> list[tuple[str, DataFrame]]:
    """The row-removing steps of :func:`clean_funding` as (step name, rows after it), in order."""
    parsed = raw.withColumns({
        "funding_total_usd": C.parse_number("funding_total_usd"),
        "market": F.coalesce(C.title_case(C.trim_ws("market")), F.lit(UNKNOWN_MARKET)),
        "category_list": C.strip_chars("category_list", "| "),
        **{c: C.parse_date(c, min_year=1900) for c in DATE_COLUMNS},
    })
    dedup = parsed.distinct()
    funded = dedup.where(F.col("funding_total_usd").isNotNull() & (F.col("funding_total_usd") != 0))
    half = F.floor(F.datediff("last_funding_at", "first_funding_at") / 2).cast("int")
    dated = funded.withColumn("mid_funding_at", F.coalesce(F.col("mid_funding_at"),
                                                           F.date_add("first_funding_at", half))).where(
        F.col("mid_funding_at").isNotNull())
    return [("repeats", dedup), ("null_or_zero_total", funded), ("undated", dated)]


def cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_funding(read_table(spark, base_dir, "startup_rounds"))


def funding_clean_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the cleaned register (declared-schema read, parsed columns) and return it read back."""
    return write_table(cleaned(spark, base_dir).select(*OUTPUT_COLUMNS), dataset_slot(spark, "funding_clean", base_dir))


def market_counts(df: DataFrame) -> DataFrame:
    """Companies per market with its tier: MASS above 120, MID 35-120, NICHE below 35."""
    per = df.groupBy("market").agg(F.count(F.lit(1)).alias("companies"))
    n = F.col("companies")
    return per.withColumn("tier", F.when(n > MASS_ABOVE, "MASS").when(n >= MID_FROM, "MID").otherwise("NICHE"))


def market_tiers_report(spark: SparkSession, base_dir: str) -> DataFrame:
    per = market_counts(cleaned(spark, base_dir)).groupBy("tier").agg(
        F.count(F.lit(1)).alias("markets"), F.sum("companies").alias("companies"))
    spine = spark.createDataFrame([("MASS",), ("MID",), ("NICHE",)], "tier string")
    per = spine.join(per, "tier", "left").fillna(0, subset=["markets", "companies"])
    return with_share(per, "companies", "share_pct")


def collapse_rare(df: DataFrame) -> DataFrame:
    """Add ``market_group``: the market when MASS, else its tier label; also its ``tier``."""
    tiers = market_counts(df).select("market", "tier")
    out = df.join(tiers, "market", "left")
    return out.withColumn("market_group", F.when(F.col("tier") == "MASS", F.col("market")).otherwise(F.col("tier")))


def collapse_rare_markets_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return collapse_rare(cleaned(spark, base_dir)).select("name", "market", "market_group")


def iqr_fences(df: DataFrame, value: str, by: list[str], k: float = IQR_K) -> DataFrame:
    """Per group: exact linear Q1 and Q3 of ``value`` and the fences Q1 - k IQR and Q3 + k IQR."""
    q = quantile_columns(df, value, {"_q1": 0.25, "_q3": 0.75}, by)
    iqr = F.col("_q3") - F.col("_q1")
    return q.withColumn("_low", F.col("_q1") - k * iqr).withColumn("_high", F.col("_q3") + k * iqr)


def flag_outliers(df: DataFrame) -> DataFrame:
    """Rows with the upper IQR fence of their market group and ``is_outlier`` = amount > fence."""
    grouped = collapse_rare(df)
    fences = iqr_fences(grouped, "funding_total_usd", ["market_group"])
    out = join_keys(grouped, fences.select("market_group", F.col("_high").alias("fence")), ["market_group"], "left")
    return out.withColumn("is_outlier", F.coalesce(F.col("funding_total_usd") > F.col("fence"), F.lit(False)))


def flag_iqr_outliers_report(spark: SparkSession, base_dir: str) -> DataFrame:
    out = flag_outliers(cleaned(spark, base_dir))
    return out.select("name", F.col("market_group").alias("market"), "funding_total_usd", "fence", "is_outlier")


def outlier_share_report(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Outlier count and share overall, per market tier and for the ``k`` groups with most outliers."""
    flagged = flag_outliers(cleaned(spark, base_dir))
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if("is_outlier").alias("outliers")]
    allrow = flagged.agg(*aggs).select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("group_value"),
                                       "rows", "outliers")
    tiers = flagged.groupBy(F.col("tier").alias("group_value")).agg(*aggs).select(
        F.lit("tier").alias("scope"), "group_value", "rows", "outliers")
    markets = flagged.groupBy(F.col("market_group").alias("group_value")).agg(*aggs)
    markets = top_k(markets, [F.desc("outliers"), F.asc("group_value")], k).select(
        F.lit("market").alias("scope"), "group_value", "rows", "outliers")
    out = allrow.unionByName(tiers).unionByName(markets)
    return out.withColumn("outlier_pct", C.pct("outliers", "rows"))


def population(df: DataFrame, min_rounds: float = MIN_YEAR_ROUNDS) -> DataFrame:
    """Outliers dropped, funding year from the mid date, then only years with enough rounds."""
    rows = flag_outliers(df).where(~F.col("is_outlier")).withColumn("year", F.year("mid_funding_at"))
    years = rows.groupBy("year").agg(F.sum("funding_rounds").alias("_r")).where(F.col("_r") >= min_rounds)
    return rows.join(years.select("year"), "year", "left_semi")


def funding_population_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return population(cleaned(spark, base_dir)).select("name", "market_group", "year", "funding_total_usd",
                                                       "funding_rounds")


def round_dynamics_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per funding year: median amount per round (rows with rounds) and total rounds."""
    pop = population(cleaned(spark, base_dir))
    per_round = pop.where(F.col("funding_rounds") > 0).withColumn(
        "_per_round", F.col("funding_total_usd") / F.col("funding_rounds"))
    med = quantile_columns(per_round, "_per_round", {"median_per_round": 0.5}, ["year"])
    rounds = pop.groupBy("year").agg(F.sum("funding_rounds").alias("rounds"))
    return rounds.join(med, "year", "left").select(F.col("year").cast("int").alias("year"), "median_per_round", "rounds")


def growing_segments_report(spark: SparkSession, base_dir: str, base_year: int = 2013, current_year: int = 2014,
                            exclude=("MID", "NICHE", UNKNOWN_MARKET)) -> DataFrame:
    pop = population(cleaned(spark, base_dir)).where(~F.col("market_group").isin(*exclude))
    per = pop.groupBy("market_group").agg(
        F.sum(F.when(F.col("year") == base_year, F.col("funding_total_usd"))).alias("base_total"),
        F.sum(F.when(F.col("year") == current_year, F.col("funding_total_usd"))).alias("current_total"))
    per = per.where((F.col("base_total") > 0) & (F.col("current_total") > F.col("base_total")))
    return per.select("market_group", "base_total", "current_total",
                      F.round(100.0 * (F.col("current_total") / F.col("base_total") - 1.0), 2).alias("growth_pct"))


def growing_segment_years_report(spark: SparkSession, base_dir: str, base_year: int = 2013, current_year: int = 2014,
                                 exclude=("MID", "NICHE", UNKNOWN_MARKET)) -> DataFrame:
    """Totals of every year for the markets that grew between two years, to tell a trend from a rebound."""
    pop = population(cleaned(spark, base_dir)).where(~F.col("market_group").isin(*exclude))
    per = pop.groupBy("market_group", "year").agg(F.sum("funding_total_usd").alias("total"))
    market = Window.partitionBy("market_group")
    before, after = (F.max(F.when(F.col("year") == y, F.col("total"))).over(market) for y in (base_year, current_year))
    grown = per.withColumn("_grown", (before > 0) & (after > before)).where("_grown AND total > 0")
    return grown.select("market_group", F.col("year").cast("int").alias("year"), F.col("total").cast("long").alias("total"))


def return_ratios(companies: DataFrame, returns: DataFrame) -> DataFrame:
    """Returned over invested dollars per funding year and type; ratios outside their type's IQR fences are NULL.

    ``returns`` is in millions of dollars.  A year and type with returns but no investment has no ratio.
    """
    yearly = companies.groupBy(F.year("mid_funding_at").cast("long").alias("year")).agg(*[F.sum(t).alias(t) for t in FUNDING_TYPES])
    invested = unpivot_columns(yearly, ["year"], FUNDING_TYPES, "funding_type", "invested", cast="double")
    both = returns.withColumn("returned", F.col("returned") * 1e6).join(invested, ["year", "funding_type"], "left")
    ratios = both.withColumn("ratio", C.safe_div("returned", "invested"))
    return mask_iqr(ratios, "ratio", ["funding_type"]).select("year", "funding_type", "invested", "returned", "ratio")


def return_ratios_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return return_ratios(cleaned(spark, base_dir), read_table(spark, base_dir, "startup_returns"))


def instrument_mix_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per funding type: total amount, companies with a positive amount and share of all types.

    One pass computes every type's sums; the 13 result cells are then
    unpivoted into rows.
    """
    df = cleaned(spark, base_dir)
    one = df.agg(*[F.sum(F.coalesce(F.col(t), F.lit(0.0))).alias(f"{t}__total") for t in FUNDING_TYPES],
                 *[F.count_if(F.col(t) > 0).alias(f"{t}__companies") for t in FUNDING_TYPES])
    rows = one.select(F.explode(F.array(*[F.struct(F.lit(t).alias("funding_type"),
                                                   F.col(f"{t}__total").alias("total"),
                                                   F.col(f"{t}__companies").alias("companies"))
                                          for t in FUNDING_TYPES])).alias("r")).select("r.*")
    return with_share(rows, "total", "share_pct")


def keep_active_years_report(spark: SparkSession, base_dir: str, min_rounds: float = MIN_YEAR_ROUNDS) -> DataFrame:
    df = cleaned(spark, base_dir)
    per = df.groupBy(F.year("mid_funding_at").alias("year")).agg(
        F.sum("funding_rounds").alias("rounds"), F.count(F.lit(1)).alias("companies"))
    return per.select("year", "rounds", "companies", F.coalesce(F.col("rounds") >= min_rounds, F.lit(False)).alias("kept"))


def funding_duration_groups_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies and money by funding span: single round, up to 365 days, or longer (also unknown span)."""
    df = cleaned(spark, base_dir)
    span = F.datediff("last_funding_at", "first_funding_at")
    grp = (F.when(F.col("funding_rounds") == 1, "single").when(span <= 365, "up_to_year").otherwise("longer"))
    per = df.groupBy(grp.alias("duration_group")).agg(F.count(F.lit(1)).alias("companies"),
                                                      F.sum("funding_total_usd").alias("amount"))
    return with_share(with_share(per, "companies", "share_companies_pct"), "amount", "share_amount_pct").select(
        "duration_group", "companies", "share_companies_pct", "amount", "share_amount_pct")


def minmax_scale(df: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    """Add ``norm_<col>`` = (x - min)/(max - min) over non-null values; a constant column gives 0."""
    stats = df.agg(*[F.min(c).alias(f"_min_{c}") for c in cols], *[F.max(c).alias(f"_max_{c}") for c in cols])
    j = join_keys(df, stats, [])
    norms = []
    for c in cols:
        rng = F.col(f"_max_{c}") - F.col(f"_min_{c}")
        norms.append(F.when(F.col(c).isNull(), None).when(rng == 0, F.lit(0.0))
                     .otherwise((F.col(c) - F.col(f"_min_{c}")).cast("double") / rng).alias(f"norm_{c}"))
    return j.select(*keep, *norms)


def minmax_scale_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return minmax_scale(cleaned(spark, base_dir), ["funding_total_usd", "funding_rounds"], ["name"])
