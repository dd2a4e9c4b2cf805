"""Reference SQL (DuckDB) for the funding-register reports."""

from kpiforge.plans.sql_fragments import pct, round2, title, trim
from kpiforge.sources.tables import FUNDING_TYPES


def _date(c: str) -> str:
    d = f"TRY_CAST(NULLIF({trim(c)}, '') AS DATE)"
    return f"CASE WHEN year({d}) >= 1900 THEN {d} END"


_MONEY = "translate(funding_total_usd, ', ', '')"

_CLEAN = f"""
p AS (SELECT DISTINCT * REPLACE (
        CASE WHEN regexp_full_match({_MONEY}, '[+-]?[0-9]+') THEN TRY_CAST({_MONEY} AS BIGINT) END AS funding_total_usd,
        coalesce({title(trim('market'))}, 'Unknown') AS market,
        trim(category_list, '| ') AS category_list,
        {_date('founded_at')} AS founded_at, {_date('first_funding_at')} AS first_funding_at,
        {_date('mid_funding_at')} AS mid_funding_at, {_date('last_funding_at')} AS last_funding_at)
      FROM startup_rounds),
f AS (SELECT * REPLACE (coalesce(mid_funding_at,
        first_funding_at + CAST(floor(datediff('day', first_funding_at, last_funding_at) / 2) AS INTEGER)) AS mid_funding_at)
      FROM p WHERE funding_total_usd IS NOT NULL AND funding_total_usd <> 0),
fc AS (SELECT * FROM f WHERE mid_funding_at IS NOT NULL)"""

FUNDING_CLEAN_SQL = "WITH " + _CLEAN + """
SELECT name, market, category_list, status, country_code, funding_total_usd, funding_rounds, founded_at,
  first_funding_at, mid_funding_at, last_funding_at FROM fc"""

_TIERS = """,
mc AS (SELECT market, count(*) AS companies,
         CASE WHEN count(*) > 120 THEN 'MASS' WHEN count(*) >= 35 THEN 'MID' ELSE 'NICHE' END AS tier FROM fc GROUP BY 1),
g AS (SELECT fc.*, mc.tier, CASE WHEN mc.tier = 'MASS' THEN fc.market ELSE mc.tier END AS market_group
      FROM fc JOIN mc ON mc.market = fc.market),
q AS (SELECT market_group, quantile_cont(funding_total_usd, 0.25) AS q1, quantile_cont(funding_total_usd, 0.75) AS q3
      FROM g GROUP BY 1),
fl AS (SELECT g.*, q.q3 + 1.5 * (q.q3 - q.q1) AS fence,
         coalesce(g.funding_total_usd > q.q3 + 1.5 * (q.q3 - q.q1), false) AS is_outlier
       FROM g JOIN q ON q.market_group = g.market_group),
pop0 AS (SELECT *, CAST(year(mid_funding_at) AS INTEGER) AS year FROM fl WHERE NOT is_outlier),
pop AS (SELECT * FROM pop0 WHERE year IN (SELECT year FROM pop0 GROUP BY 1 HAVING sum(funding_rounds) >= 50))"""

MARKET_TIERS_SQL = "WITH " + _CLEAN + _TIERS + f""",
t AS (SELECT s.tier, count(mc.market) AS markets, CAST(coalesce(sum(mc.companies), 0) AS BIGINT) AS companies
      FROM (VALUES ('MASS'), ('MID'), ('NICHE')) s(tier) LEFT JOIN mc ON mc.tier = s.tier GROUP BY 1)
SELECT tier, markets, companies, {pct('companies', 'sum(companies) OVER ()')} AS share_pct FROM t"""

COLLAPSE_RARE_MARKETS_SQL = "WITH " + _CLEAN + _TIERS + "\nSELECT name, market, market_group FROM g"

FLAG_IQR_OUTLIERS_SQL = "WITH " + _CLEAN + _TIERS + """
SELECT name, market_group AS market, funding_total_usd, fence, is_outlier FROM fl"""

OUTLIER_SHARE_SQL = "WITH " + _CLEAN + _TIERS + f""",
r AS (SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS group_value, count(*) AS rows, count(*) FILTER (WHERE is_outlier) AS outliers FROM fl
      UNION ALL SELECT 'tier', tier, count(*), count(*) FILTER (WHERE is_outlier) FROM fl GROUP BY tier
      UNION ALL SELECT * FROM (SELECT 'market', market_group, count(*) AS rows, count(*) FILTER (WHERE is_outlier) AS outliers
                               FROM fl GROUP BY market_group ORDER BY outliers DESC, market_group LIMIT 10))
SELECT scope, group_value, rows, outliers, {pct('outliers', 'rows')} AS outlier_pct FROM r"""

FUNDING_POPULATION_SQL = "WITH " + _CLEAN + _TIERS + """
SELECT name, market_group, year, funding_total_usd, funding_rounds FROM pop"""

ROUND_DYNAMICS_SQL = "WITH " + _CLEAN + _TIERS + """
SELECT year, quantile_cont(CASE WHEN funding_rounds > 0 THEN funding_total_usd / funding_rounds END, 0.5) AS median_per_round,
  sum(funding_rounds) AS rounds FROM pop GROUP BY 1"""

GROWING_SEGMENTS_SQL = "WITH " + _CLEAN + _TIERS + f""",
s AS (SELECT market_group, sum(funding_total_usd) FILTER (WHERE year = 2013) AS base_total,
        sum(funding_total_usd) FILTER (WHERE year = 2014) AS current_total
      FROM pop WHERE market_group NOT IN ('MID', 'NICHE', 'Unknown') GROUP BY 1)
SELECT market_group, CAST(base_total AS BIGINT) AS base_total, CAST(current_total AS BIGINT) AS current_total,
  {round2('100.0 * (current_total / base_total - 1)')} AS growth_pct
FROM s WHERE base_total > 0 AND current_total > base_total"""

INSTRUMENT_MIX_SQL = "WITH " + _CLEAN + ",\nm AS (" + "\n  UNION ALL ".join(
    f"SELECT '{t}' AS funding_type, sum(coalesce({t}, 0.0)) AS total, count(*) FILTER (WHERE {t} > 0) AS companies FROM fc"
    for t in FUNDING_TYPES) + f""")
SELECT funding_type, total, companies, {pct('total', 'sum(total) OVER ()')} AS share_pct FROM m"""

KEEP_ACTIVE_YEARS_SQL = "WITH " + _CLEAN + """
SELECT CAST(year(mid_funding_at) AS INTEGER) AS year, sum(funding_rounds) AS rounds, count(*) AS companies,
  coalesce(sum(funding_rounds) >= 50, false) AS kept FROM fc GROUP BY 1"""

FUNDING_DURATION_GROUPS_SQL = "WITH " + _CLEAN + f""",
d AS (SELECT CASE WHEN funding_rounds = 1 THEN 'single'
                  WHEN datediff('day', first_funding_at, last_funding_at) <= 365 THEN 'up_to_year' ELSE 'longer' END AS duration_group,
        count(*) AS companies, CAST(sum(funding_total_usd) AS BIGINT) AS amount FROM fc GROUP BY 1)
SELECT duration_group, companies, {pct('companies', 'sum(companies) OVER ()')} AS share_companies_pct, amount,
  {pct('amount', 'sum(amount) OVER ()')} AS share_amount_pct FROM d"""

MINMAX_SCALE_SQL = "WITH " + _CLEAN + """,
s AS (SELECT min(funding_total_usd) AS a0, max(funding_total_usd) AS a1, min(funding_rounds) AS r0, max(funding_rounds) AS r1 FROM fc)
SELECT name,
  CASE WHEN funding_total_usd IS NULL THEN NULL WHEN a1 = a0 THEN 0.0 ELSE (funding_total_usd - a0) / (a1 - a0) END AS norm_funding_total_usd,
  CASE WHEN funding_rounds IS NULL THEN NULL WHEN r1 = r0 THEN 0.0 ELSE (funding_rounds - r0) / (r1 - r0) END AS norm_funding_rounds
FROM fc, s"""

FUNDING_STEP_COUNTS = "SELECT * FROM (WITH " + _CLEAN + """
SELECT 'funding_clean' AS job, 0 AS i, 'input' AS step, (SELECT count(*) FROM startup_rounds) AS n
UNION ALL SELECT 'funding_clean', 1, 'repeats', (SELECT count(*) FROM p)
UNION ALL SELECT 'funding_clean', 2, 'null_or_zero_total', (SELECT count(*) FROM f)
UNION ALL SELECT 'funding_clean', 3, 'undated', (SELECT count(*) FROM fc))"""
