"""Reference SQL (DuckDB) for the company directory and the returns on funding."""

from kpiforge.plans.funding_sql import _CLEAN, _MONEY, _date
from kpiforge.plans.sql_fragments import pct, title, trim
from kpiforge.sources.tables import FUNDING_TYPES

_ENTRIES = f"""
e AS (SELECT DISTINCT {trim('name')} AS name, lower({trim('homepage_url')}) AS homepage_url,
        coalesce({title(trim('market'))}, 'Unknown') AS market, trim({trim('category_list')}, '| ') AS category_list,
        coalesce(lower({trim('status')}), 'unknown') AS status, coalesce(upper({trim('country_code')}), 'Unknown') AS country_code,
        coalesce({title(trim('region'))}, 'Unknown') AS region, coalesce({title(trim('city'))}, 'Unknown') AS city,
        CASE WHEN regexp_full_match({_MONEY}, '[+-]?[0-9]+') THEN TRY_CAST({_MONEY} AS BIGINT) END AS funding_total_usd,
        coalesce(funding_rounds, 0) AS funding_rounds, {_date('last_funding_at')} AS last_funding_at
      FROM startup_rounds),
r AS (SELECT *, name IS NOT NULL AND homepage_url IS NOT NULL AS known,
        count(*) OVER (PARTITION BY lower(name), homepage_url) AS entries,
        row_number() OVER (PARTITION BY lower(name), homepage_url
          ORDER BY funding_total_usd DESC NULLS LAST, last_funding_at DESC NULLS LAST, name DESC, market DESC, category_list DESC NULLS LAST,
            status DESC, country_code DESC, region DESC, city DESC, funding_rounds DESC) = 1 AS keep FROM e),
d AS (SELECT * EXCLUDE (known, entries, keep) FROM r WHERE keep OR NOT known)"""

REPEATED_COMPANIES_SQL = "WITH " + _ENTRIES + """
SELECT name, homepage_url, city, market, funding_total_usd, last_funding_at, entries, keep FROM r WHERE known AND entries > 1"""

COMPANY_DIRECTORY_SQL = "WITH " + _ENTRIES + "\nSELECT * FROM d"

COMPANIES_BY_STATUS_SQL = "WITH " + _ENTRIES + f""",
s AS (SELECT l.status, count(d.status) AS companies, CAST(coalesce(sum(d.funding_total_usd), 0) AS BIGINT) AS funding_total_usd
      FROM (VALUES ('operating'), ('ipo'), ('acquired'), ('closed'), ('unknown')) l(status) LEFT JOIN d ON d.status = l.status GROUP BY 1)
SELECT status, companies, {pct('companies', 'sum(companies) OVER ()')} AS share_pct, funding_total_usd FROM s"""

FUNDING_BREAK_EVEN_SQL = "WITH " + _CLEAN + ",\ni AS (" + "\n  UNION ALL ".join(
    f"SELECT year(mid_funding_at) AS year, '{t}' AS funding_type, coalesce(sum({t}), 0) AS invested FROM fc GROUP BY 1" for t in FUNDING_TYPES) + """),
b AS (SELECT funding_type, year, coalesce(invested, 0) AS invested, coalesce(CAST(round(returned * 1000000) AS BIGINT), 0) AS returned
      FROM startup_returns FULL JOIN i USING (year, funding_type)),
c AS (SELECT *, sum(invested) OVER w AS total_in, sum(returned) OVER w AS total_out FROM b WINDOW w AS (PARTITION BY funding_type ORDER BY year))
SELECT funding_type, sum(invested) AS invested, CAST(sum(returned) AS BIGINT) AS returned,
  min(year) FILTER (WHERE total_in > 0 AND total_out >= total_in) AS break_even_year FROM c GROUP BY 1"""
