"""Company directory of the funding register: tidy entries, repeated companies for review, and money returned.

The register lists a company once for each source that reported it, and the entries differ.
:func:`repeated_companies` lists them with the entry to keep; whoever reviews the list can change
it before :func:`company_directory` removes the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions import columns as C
from kpiforge.operators.cleaning import drop_listed, fill_defaults, normalize_names, normalize_text, rescale_units, with_all_labels
from kpiforge.operators.profiling import text_columns
from kpiforge.operators.reshape import unpivot_columns, with_share
from kpiforge.plans.funding import cleaned
from kpiforge.session import dataset_slot
from kpiforge.sources import read_table, write_table
from kpiforge.sources.tables import FUNDING_TYPES

COLUMNS = ["name", "homepage_url", "market", "category_list", "status", "country_code", "region", "city", "funding_total_usd", "funding_rounds", "last_funding_at"]
#: What a company does today, from active to gone; "unknown" where the register is silent.
STATUSES = ["operating", "ipo", "acquired", "closed", "unknown"]
LETTER_CASE = {"homepage_url": "lower", "market": "title", "status": "lower", "country_code": "upper", "region": "title", "city": "title"}
DEFAULTS = {"market": "Unknown", "status": "unknown", "country_code": "Unknown", "region": "Unknown", "city": "Unknown", "funding_rounds": 0.0}


def directory_entries(raw: DataFrame) -> DataFrame:
    """Distinct register entries with tidy text and numbers; missing labels are named, an unknown total stays NULL."""
    named = normalize_names(raw).select(*COLUMNS)
    tidy = normalize_text(named, {c: LETTER_CASE.get(c, "keep") for c in text_columns(named)})
    parsed = tidy.withColumns({"funding_total_usd": C.parse_number("funding_total_usd"), "category_list": C.strip_chars("category_list", "| "),
                               "last_funding_at": C.parse_date("last_funding_at", min_year=1900)})
    return fill_defaults(parsed, DEFAULTS).distinct()


def _marked(entries: DataFrame) -> DataFrame:
    """With ``company`` (NULL if the name or the homepage is missing) and ``entry``, a hash of all columns."""
    company: Column = F.concat(F.lower("name"), F.lit("\n"), "homepage_url")
    return entries.withColumns({"company": company, "entry": F.xxhash64(*COLUMNS)})


def repeated_companies(entries: DataFrame) -> DataFrame:
    """Entries that share name and homepage with another one; ``keep`` marks the best funded, then the latest funded."""
    marked = _marked(entries)
    rank = F.struct("funding_total_usd", "last_funding_at", *[c for c in COLUMNS if c not in ("funding_total_usd", "last_funding_at")], "entry")
    best = marked.where("company IS NOT NULL").groupBy("company").agg(F.max(rank)["entry"].alias("_best"), F.count("*").alias("entries")).where("entries > 1")
    return marked.join(best, "company").withColumn("keep", F.col("entry") == F.col("_best")).drop("_best")


def company_directory(entries: DataFrame, reviewed: DataFrame) -> DataFrame:
    """The entries without those that a review list (``company``, ``entry``, ``keep``) doesn't keep."""
    return drop_listed(_marked(entries), reviewed.where("NOT keep"), ["company", "entry"]).select(*COLUMNS)


def _entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return directory_entries(read_table(spark, base_dir, "startup_rounds"))


def repeated_companies_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The review list: companies with several differing entries, and which entry stays."""
    return repeated_companies(_entries(spark, base_dir)).select("name", "homepage_url", "city", "market", "funding_total_usd", "last_funding_at", "entries", "keep")


def company_directory_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the directory with one entry for each company and return it read back."""
    entries = _entries(spark, base_dir)
    return write_table(company_directory(entries, repeated_companies(entries)), dataset_slot(spark, "company_directory", base_dir))


def companies_by_status_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies and their funding for each status, in business order; a status that no company has counts 0."""
    entries = _entries(spark, base_dir)
    per = company_directory(entries, repeated_companies(entries)).groupBy("status").agg(
        F.count("*").alias("companies"), F.sum("funding_total_usd").alias("funding_total_usd"))
    every = fill_defaults(with_all_labels(per, "status", STATUSES), {"companies": 0, "funding_total_usd": 0})
    return with_share(every, "companies", "share_pct").select("status", "companies", "share_pct", "funding_total_usd")


def funding_break_even(companies: DataFrame, returns: DataFrame) -> DataFrame:
    """For each funding type, dollars invested and returned so far and the first year in which returns had caught up.

    ``returns`` is in millions of dollars.  The year is NULL while the returns lag behind, or if nothing was invested.
    """
    yearly = companies.groupBy(F.year("mid_funding_at").cast("long").alias("year")).agg(*[F.sum(t).alias(t) for t in FUNDING_TYPES])
    invested = unpivot_columns(yearly, ["year"], FUNDING_TYPES, "funding_type", "invested", cast="double")
    returned = rescale_units(returns, ["returned"]).groupBy("year", "funding_type").agg(F.sum("returned").alias("returned"))
    both = fill_defaults(returned.join(invested, ["year", "funding_type"], "full"), {"invested": 0.0, "returned": 0})
    so_far = Window.partitionBy("funding_type").orderBy("year")  # a row for each year
    summed = both.select("funding_type", "year", "invested", "returned", F.sum("invested").over(so_far).alias("_in"), F.sum("returned").over(so_far).alias("_out"))
    return summed.groupBy("funding_type").agg(
        F.sum("invested").alias("invested"), F.sum("returned").alias("returned"),
        F.min(F.when((F.col("_in") > 0) & (F.col("_out") >= F.col("_in")), F.col("year"))).alias("break_even_year"))


def funding_break_even_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return funding_break_even(cleaned(spark, base_dir), read_table(spark, base_dir, "startup_returns"))
