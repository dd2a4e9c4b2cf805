"""Reference SQL (DuckDB) for the listening-service reports."""

from kpiforge.plans.sql_fragments import round2

_U = "(SELECT *, TRY_CAST(msk_business_dt_str AS DATE) AS day FROM book_usage)"

USAGE_PER_USER_SQL = """
SELECT usage_geo_id_name AS city, puid, sum(coalesce(hours, 0.0)) AS hours
FROM (SELECT DISTINCT * FROM book_usage) WHERE usage_geo_id_name IN ('Lakeside', 'Harborview') GROUP BY 1, 2"""

TOP_BY_AUDIENCE_SQL = """
WITH r AS (SELECT * FROM book_usage WHERE hours > 0),
a AS (SELECT main_author_name AS label, count(DISTINCT puid) AS listeners, sum(hours) AS hours FROM r GROUP BY 1),
t AS (SELECT concat_ws(' | ', main_content_name, array_to_string(published_topic_title_list, ', '), main_author_name) AS label,
        count(DISTINCT puid) AS listeners, sum(hours) AS hours
      FROM r GROUP BY main_content_name, array_to_string(published_topic_title_list, ', '), main_author_name)
SELECT 'author' AS dimension, CAST(row_number() OVER (ORDER BY listeners DESC, label) AS INTEGER) AS rank, *
FROM a QUALIFY rank <= 3
UNION ALL
SELECT 'title', CAST(row_number() OVER (ORDER BY listeners DESC, label) AS INTEGER) AS rank, * FROM t QUALIFY rank <= 3"""

RETENTION_DAILY_SQL = f"""
WITH u AS {_U},
a AS (SELECT DISTINCT puid, day FROM u WHERE hours > 0),
c AS (SELECT puid FROM a WHERE day = DATE '2024-12-01'),
n AS (SELECT count(*) AS size FROM c),
d AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2024-12-01', CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
      FROM u),
p AS (SELECT day, count(*) AS k FROM a WHERE puid IN (SELECT puid FROM c) GROUP BY 1)
SELECT d.day, CAST(coalesce(p.k, 0) AS BIGINT) AS active_cohort_users,
  {round2('coalesce(p.k, 0) / NULLIF(n.size, 0)')} AS retention
FROM d LEFT JOIN p ON p.day = d.day CROSS JOIN n"""

SUBSCRIPTION_LTV_SQL = f"""
WITH u AS {_U},
pu AS (SELECT usage_geo_id_name AS city, puid, count(DISTINCT date_trunc('month', day)) AS months FROM u
       WHERE hours > 0 GROUP BY 1, 2)
SELECT city, count(*) AS users, {round2('avg(months * 399.0)')} AS avg_ltv FROM pu GROUP BY 1"""

REVENUE_PER_USAGE_HOUR_SQL = f"""
WITH u AS (SELECT *, TRY_CAST(msk_business_dt_str AS DATE) AS day FROM (SELECT DISTINCT * FROM book_usage)
           WHERE hours IS NOT NULL),
m AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(DISTINCT CASE WHEN hours > 0 THEN puid END) AS mau,
        sum(hours) AS h FROM u GROUP BY 1)
SELECT month, mau, {round2('h')} AS hours, {round2('mau * 399.0 / NULLIF(h, 0)')} AS revenue_per_hour FROM m"""

USAGE_ACTIVITY_PROFILE_SQL = """
WITH u AS (SELECT *, TRY_CAST(msk_business_dt_str AS DATE) AS day FROM (SELECT DISTINCT * FROM book_usage) WHERE hours > 0),
p AS (SELECT puid, count(DISTINCT day) AS d, count(DISTINCT main_content_id) AS titles, sum(hours) AS h FROM u GROUP BY 1)
SELECT CASE WHEN d = 1 THEN '1' WHEN d <= 4 THEN '2-4' WHEN d <= 14 THEN '5-14' ELSE '15+' END AS band,
  count(*) AS users, avg(h) AS avg_hours, avg(titles) AS avg_titles FROM p GROUP BY 1"""
