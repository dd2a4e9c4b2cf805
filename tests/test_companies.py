"""Company directory and returns on funding: reference SQL, and review lists changed by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kpiforge.plans import companies as CO
from kpiforge.plans import companies_sql as COS
from tests.compare import check_query

CASES = [
    ("repeated_companies", CO.repeated_companies_report, COS.REPEATED_COMPANIES_SQL),
    ("company_directory", CO.company_directory_table, COS.COMPANY_DIRECTORY_SQL),
    ("companies_by_status", CO.companies_by_status_report, COS.COMPANIES_BY_STATUS_SQL),
    ("funding_break_even", CO.funding_break_even_report, COS.FUNDING_BREAK_EVEN_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, fn, sql):
    check_query(spark, request.getfixturevalue(folder), fn, sql)


def test_reviewed_entries_go(spark):
    text = ("name", "homepage_url", "market", "category_list", "status", "country_code", "region", "city", "funding_total_usd", "last_funding_at")
    rows = [(" Acme ", "http://a.example", "5,000"), ("ACME", "HTTP://A.example", "7,000"), ("Acme", "http://b.example", "1"), ("Acme", None, "2"), ("Acme", None, "3")]
    raw = spark.createDataFrame(rows, "name string, homepage_url string, funding_total_usd string").withColumns(
        {c: F.lit(None).cast("string") for c in text if c not in ("name", "homepage_url", "funding_total_usd")}).withColumn("Funding Rounds", F.lit(1.0))
    entries = CO.directory_entries(raw)
    listed = CO.repeated_companies(entries)
    assert {(r.name, r.funding_total_usd, r.keep) for r in listed.collect()} == {("Acme", 5000, False), ("ACME", 7000, True)}
    assert {r.funding_total_usd for r in CO.company_directory(entries, listed).collect()} == {7000, 1, 2, 3}
    other_way = listed.withColumn("keep", ~F.col("keep"))
    assert {r.funding_total_usd for r in CO.company_directory(entries, other_way).collect()} == {5000, 1, 2, 3}


def test_break_even_year(spark):
    years = [(2001, 100.0), (2002, 50.0), (2003, None)]
    companies = spark.createDataFrame(years, "y int, seed double").select(F.make_date("y", F.lit(6), F.lit(1)).alias("mid_funding_at"), "seed", *[
        F.lit(None).cast("double").alias(t) for t in CO.FUNDING_TYPES if t != "seed"])
    returns = spark.createDataFrame([(2001, "seed", 0.00004), (2002, "seed", 0.00011), (2004, "seed", 1.0), (2002, "angel", 2.01)], "year long, funding_type string, returned double")
    found = {r.funding_type: tuple(r)[1:] for r in CO.funding_break_even(companies, returns).collect()}
    assert found["seed"] == (150.0, 1_000_150, 2002) and found["angel"] == (0.0, 2_010_000, None)
