"""Reference SQL (DuckDB) for the listing reports; trim bounds restated as discrete percentiles."""

from kpiforge.plans.sql_fragments import pct, round2


def _disc(col: str, p: float) -> str:
    """Smallest value whose cumulative share of non-null values reaches p."""
    return f"""(SELECT min(v) FROM (
    SELECT v, sum(c) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum, sum(c) OVER () AS n
    FROM (SELECT CAST({col} AS DOUBLE) AS v, count(*) AS c FROM ads WHERE {col} IS NOT NULL GROUP BY 1))
  WHERE cum >= {p} * n)"""


_TRIM = f"""
ads AS (SELECT DISTINCT * FROM flat_ads),
b AS (SELECT {_disc('total_area', 0.99)} AS a99, {_disc('rooms', 0.99)} AS r99, {_disc('balcony', 0.99)} AS b99,
        {_disc('ceiling_height', 0.01)} AS c01, {_disc('ceiling_height', 0.99)} AS c99),
t AS (SELECT ads.* FROM ads, b
      WHERE ads.total_area < b.a99 AND (ads.rooms IS NULL OR ads.rooms < b.r99)
        AND (ads.balcony IS NULL OR ads.balcony < b.b99)
        AND (ads.ceiling_height IS NULL OR (ads.ceiling_height > b.c01 AND ads.ceiling_height < b.c99)))"""

LISTING_TRIM_SQL = "WITH " + _TRIM + "\nSELECT * FROM t"

_CLOSED = """,
cc AS (SELECT *, CASE WHEN city = 'Northport' THEN 'Northport' ELSE 'Rest of region' END AS region,
         last_price / NULLIF(total_area, 0) AS pm2
       FROM t WHERE settlement_type = 'city' AND year(first_day_exposition) BETWEEN 2015 AND 2018
         AND days_exposition IS NOT NULL)"""

TIME_ON_MARKET_SQL = "WITH " + _TRIM + _CLOSED + f""",
g AS (SELECT region,
        CASE WHEN days_exposition BETWEEN 1 AND 30 THEN '1-30' WHEN days_exposition BETWEEN 31 AND 90 THEN '31-90'
             WHEN days_exposition BETWEEN 91 AND 180 THEN '91-180' WHEN days_exposition >= 181 THEN '181+'
             ELSE 'other' END AS band, *
      FROM cc),
a AS (SELECT region, band, count(DISTINCT id) AS listings, {round2('avg(pm2)')} AS avg_price_m2,
        {round2('avg(total_area)')} AS avg_area, {round2('avg(rooms)')} AS avg_rooms, {round2('avg(balcony)')} AS avg_balcony,
        {round2('avg(kitchen_area)')} AS avg_kitchen, {round2('avg(floor)')} AS avg_floor,
        {round2('avg(floors_total)')} AS avg_floors_total
      FROM g GROUP BY 1, 2)
SELECT region, band, listings, {pct('listings', 'sum(listings) OVER (PARTITION BY region)')} AS share_pct,
  avg_price_m2, avg_area, avg_rooms, avg_balcony, avg_kitchen, avg_floor, avg_floors_total FROM a"""

OPEN_CLOSE_SEASONALITY_SQL = "WITH " + _TRIM + f""",
c AS (SELECT *, first_day_exposition + CAST(floor(days_exposition) AS INTEGER) AS removed_on FROM t
      WHERE settlement_type = 'city' AND year(first_day_exposition) BETWEEN 2015 AND 2018 AND days_exposition > 0),
p AS (SELECT CAST(month(first_day_exposition) AS INTEGER) AS month, count(*) AS published,
        {round2('avg(last_price / NULLIF(total_area, 0))')} AS avg_price_m2, {round2('avg(total_area)')} AS avg_area
      FROM c GROUP BY 1),
r AS (SELECT CAST(month(removed_on) AS INTEGER) AS month, count(*) AS removed FROM c
      WHERE year(removed_on) BETWEEN 2015 AND 2018 GROUP BY 1)
SELECT coalesce(p.month, r.month) AS month, coalesce(published, 0) AS published, coalesce(removed, 0) AS removed,
  avg_price_m2, avg_area FROM p FULL JOIN r ON p.month = r.month"""

SEASON_COMPARISON_SQL = "WITH " + _TRIM + _CLOSED + f"""
SELECT region, CASE WHEN month(first_day_exposition) IN (12, 1, 2) THEN 'winter'
                    WHEN month(first_day_exposition) IN (3, 4, 5) THEN 'spring'
                    WHEN month(first_day_exposition) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
  count(*) AS listings, {round2('avg(days_exposition)')} AS avg_days, {round2('avg(pm2)')} AS avg_price_m2,
  {round2('avg(total_area)')} AS avg_area
FROM cc GROUP BY 1, 2"""

LISTING_KPIS_SQL = "WITH " + _TRIM + """
SELECT 'day' AS grain, first_day_exposition AS period_start, count(*) AS listings, avg(last_price) AS avg_price,
  avg(total_area) AS avg_area, avg(days_exposition) AS avg_days FROM t GROUP BY 2
UNION ALL SELECT 'week', CAST(date_trunc('week', first_day_exposition) AS DATE), count(*), avg(last_price), avg(total_area),
  avg(days_exposition) FROM t GROUP BY 2
UNION ALL SELECT 'month', CAST(date_trunc('month', first_day_exposition) AS DATE), count(*), avg(last_price), avg(total_area),
  avg(days_exposition) FROM t GROUP BY 2
UNION ALL SELECT 'year', CAST(date_trunc('year', first_day_exposition) AS DATE), count(*), avg(last_price), avg(total_area),
  avg(days_exposition) FROM t GROUP BY 2"""

LISTING_OVERVIEW_SQL = "WITH " + _TRIM + """,
r AS (SELECT *, CASE WHEN city = 'Northport' THEN 'Northport' ELSE 'Rest of region' END AS region FROM t)
SELECT 'removed_pct' AS measure, CAST(NULL AS VARCHAR) AS group_value,
  100.0 * count(days_exposition) / NULLIF(count(*), 0) AS value FROM r
UNION ALL SELECT 'median_days', NULL, quantile_cont(days_exposition, 0.5) FROM r
UNION ALL SELECT 'type_share_pct', settlement_type, 100.0 * count(*) / sum(count(*)) OVER () FROM r GROUP BY settlement_type
UNION ALL SELECT 'region_share_pct', region, 100.0 * count(*) / sum(count(*)) OVER () FROM r GROUP BY region"""

LOCALITY_RANKING_SQL = "WITH " + _TRIM + """
SELECT CAST(row_number() OVER (ORDER BY listings DESC, city) AS INTEGER) AS rank, * FROM (
  SELECT city, count(*) AS listings, 100.0 * count(days_exposition) / count(*) AS sold_pct,
    avg(days_exposition) AS avg_days, avg(last_price / NULLIF(total_area, 0)) AS avg_price_m2
  FROM t WHERE city <> 'Northport' GROUP BY 1)
ORDER BY listings DESC, city LIMIT 5"""

PRICE_BY_ATTRIBUTE_SQL = "WITH " + _TRIM + """,
a AS (SELECT last_price / total_area AS pm2, CAST(open_plan AS VARCHAR) AS open_plan,
        CAST(is_apartment AS VARCHAR) AS is_apartment,
        CAST(CAST(parks_nearby > 0 AS INTEGER) AS VARCHAR) AS has_park,
        CAST(CAST(ponds_nearby > 0 AS INTEGER) AS VARCHAR) AS has_pond FROM t WHERE total_area > 0),
l AS (SELECT 'open_plan' AS attribute, open_plan AS value, pm2 FROM a
      UNION ALL SELECT 'is_apartment', is_apartment, pm2 FROM a
      UNION ALL SELECT 'has_park', has_park, pm2 FROM a
      UNION ALL SELECT 'has_pond', has_pond, pm2 FROM a)
SELECT attribute, value, count(*) AS listings, avg(pm2) AS avg_price_m2 FROM l WHERE value IS NOT NULL GROUP BY 1, 2"""

WEEKDAY_ACTIVITY_SQL = f"""
WITH ads AS (SELECT DISTINCT * FROM flat_ads),
w AS (SELECT CAST(isodow(first_day_exposition) AS INTEGER) AS weekday, count(*) AS publications FROM ads GROUP BY 1)
SELECT weekday, publications, {round2('100.0 * publications / sum(publications) OVER ()')} AS share_pct,
  publications = max(publications) OVER () AS is_peak FROM w"""

TIME_TO_SALE_CURVE_SQL = "WITH " + _TRIM + """,
k AS (SELECT CASE WHEN city = 'Northport' THEN 'Northport' ELSE 'Rest of region' END AS region, days_exposition IS NOT NULL AS is_sold,
        coalesce(days_exposition, CAST(date_diff('day', first_day_exposition, (SELECT max(first_day_exposition) FROM flat_ads)) AS DOUBLE)) AS days FROM t),
s AS (SELECT region, days, count(*) AS sold FROM k WHERE is_sold GROUP BY 1, 2),
r AS (SELECT s.*, (SELECT count(*) FROM k WHERE k.region = s.region AND k.days >= s.days) AS at_risk FROM s)
SELECT region, days, at_risk, sold, product(1.0 - sold / at_risk) OVER (PARTITION BY region ORDER BY days) AS unsold_share FROM r"""
