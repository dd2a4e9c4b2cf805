"""Reference SQL (DuckDB) for the data-quality and profiling jobs, with their registered defaults."""

from kpiforge.plans.funding_sql import FUNDING_STEP_COUNTS
from kpiforge.plans.sql_fragments import pct, trim, year_range
from kpiforge.sources.tables import SCHEMAS

_SR = SCHEMAS["startup_rounds"]

NULL_PROFILE_SQL = "WITH n AS (SELECT count(*) AS rows_ FROM startup_rounds)\n" + "\nUNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, n.rows_ AS rows, "
    f"(SELECT count(*) FROM startup_rounds WHERE \"{f.name}\" IS NULL) AS nulls, "
    f"{pct(f'(SELECT count(*) FROM startup_rounds WHERE \"{f.name}\" IS NULL)', 'n.rows_')} AS null_pct FROM n"
    for f in _SR.fields)

_NUM_COLS = ["last_price", "total_area", "rooms", "ceiling_height", "days_exposition"]

NUMERIC_PROFILE_SQL = "WITH l AS (" + "\n  UNION ALL ".join(
    f"SELECT settlement_type AS group_value, '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM flat_ads"
    for c in _NUM_COLS) + """),
g AS (SELECT settlement_type AS group_value, 100.0 * count(*) / sum(count(*)) OVER () AS share FROM flat_ads GROUP BY 1),
s AS (SELECT group_value, column_name, count(*) AS count, avg(v) AS mean,
        CASE WHEN count(*) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
        quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
      FROM l WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY 1, 2)
SELECT s.*, g.share AS group_share_pct
FROM s JOIN g ON g.group_value IS NOT DISTINCT FROM s.group_value"""

CATEGORY_PROFILE_SQL = """
WITH a AS (SELECT CASE WHEN json_valid(user_params) THEN user_params END AS p FROM app_users),
l AS (SELECT 'gender' AS column_name, json_extract_string(p, '$.gender') AS v FROM a
      UNION ALL SELECT 'region', json_extract_string(p, '$.region') FROM a
      UNION ALL SELECT 'acq_channel', json_extract_string(p, '$.acq_channel') FROM a
      UNION ALL SELECT 'buyer_segment', json_extract_string(p, '$.buyer_segment') FROM a)
SELECT column_name, count(DISTINCT v) AS "distinct", list(DISTINCT v ORDER BY v) AS "values"
FROM l WHERE v IS NOT NULL GROUP BY 1"""

TIME_COVERAGE_SQL = """
WITH t AS (SELECT event_time AS ts FROM app_events WHERE event_time IS NOT NULL),
s AS (SELECT min(ts) AS min_time, max(ts) AS max_time, count(DISTINCT date_trunc('week', ts)) AS distinct_weeks,
        count(DISTINCT date_trunc('month', ts)) AS distinct_months FROM t)
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS rows, any_value(min_time) AS min_time,
  any_value(max_time) AS max_time,
  CAST(trunc((epoch_us(any_value(max_time)) - epoch_us(any_value(min_time))) / 86400000000.0) AS INTEGER) AS span_days,
  any_value(distinct_weeks) AS distinct_weeks, any_value(distinct_months) AS distinct_months
FROM t, s GROUP BY 1"""

DUPLICATE_REPORT_SQL = """
SELECT to_json([CAST(order_id AS VARCHAR), CAST(product_id AS VARCHAR)])::VARCHAR AS key_value, count(*) AS rows,
  count(*) - 1 AS surplus
FROM purchases GROUP BY order_id, product_id HAVING count(*) > 1"""

_PAIRS = [("app_events", "user_id", "app_users", "user_id"), ("purchases", "user_id", "app_users", "user_id"),
          ("app_events", "product_id", "catalog", "product_id"), ("purchases", "product_id", "catalog", "product_id"),
          ("shop_lines", "order_id", "shop_orders", "order_id"), ("shop_reviews", "order_id", "shop_orders", "order_id"),
          ("purchases", "user_id", "app_events", "user_id")]

INTEGRITY_REPORT_SQL = "\nUNION ALL ".join(f"""
SELECT '{c}.{cc}' AS child, '{p}.{pc}' AS parent, count(*) AS child_rows, count(DISTINCT {cc}) AS child_keys,
  count(DISTINCT {cc}) FILTER (WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS orphan_keys,
  count(*) FILTER (WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS orphan_rows,
  count(*) FILTER (WHERE {cc} IS NULL) AS null_rows
FROM {c}""" for c, cc, p, pc in _PAIRS)

RULE_VIOLATIONS_SQL = f"""
WITH r AS (
  SELECT 'purchases' AS table_name, 'quantity_nonpositive' AS rule, count(*) FILTER (WHERE quantity <= 0) AS violations, count(*) AS rows FROM purchases
  UNION ALL SELECT 'purchases', 'price_negative', count(*) FILTER (WHERE unit_price < 0), count(*) FROM purchases
  UNION ALL SELECT 'purchases', 'total_mismatch', count(*) FILTER (WHERE abs(quantity * unit_price - total_price) > 0.01), count(*) FROM purchases
  UNION ALL SELECT 'flat_ads', 'floor_above_total', count(*) FILTER (WHERE floor > floors_total), count(*) FROM flat_ads
  UNION ALL SELECT 'flat_ads', 'ceiling_out_of_range', count(*) FILTER (WHERE ceiling_height < 2 OR ceiling_height > 6), count(*) FROM flat_ads
  UNION ALL SELECT 'flat_ads', 'area_nonpositive', count(*) FILTER (WHERE total_area <= 0), count(*) FROM flat_ads
  UNION ALL SELECT 'flat_ads', 'kitchen_exceeds_area', count(*) FILTER (WHERE kitchen_area > total_area), count(*) FROM flat_ads)
SELECT table_name, rule, violations, rows, {pct('violations', 'rows')} AS pct FROM r"""

_IDS = [("shop_orders", "order_id"), ("shop_orders", "customer_id"), ("shop_lines", "order_id"),
        ("shop_lines", "seller_id"), ("shop_reviews", "review_id"), ("shop_reviews", "order_id")]

ID_FORMAT_PROFILE_SQL = "WITH l AS (" + "\n  UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CASE WHEN {c} IS NULL OR {trim(c)} = '' THEN NULL "
    f"ELSE CAST(length({c}) AS INTEGER) END AS length FROM {t}" for t, c in _IDS) + """),
g AS (SELECT table_name, column_name, length, count(*) AS rows FROM l GROUP BY 1, 2, 3)
SELECT table_name, column_name, length, rows,
  CAST(sum(CASE WHEN length IS NULL THEN rows ELSE 0 END) OVER (PARTITION BY table_name, column_name) AS BIGINT) AS blank_rows
FROM g"""

PAYLOAD_PATTERN_PROFILE_SQL = """
WITH c AS (SELECT event_type, user_id,
  CASE WHEN event_params IS NULL THEN 'null'
       WHEN json_valid(event_params) AND json_type(event_params) = 'OBJECT' AND len(json_keys(event_params)) = 0 THEN 'empty'
       WHEN NOT json_valid(event_params) OR json_type(event_params) <> 'OBJECT' THEN 'invalid'
       WHEN NOT list_contains(json_keys(event_params), 'os') THEN 'no_os'
       WHEN length(event_params) > 1000 THEN 'long' ELSE 'ok' END AS payload_class FROM app_events)
SELECT event_type, payload_class, count(*) AS rows, count(DISTINCT user_id) AS users FROM c GROUP BY 1, 2"""

MULTIPLICITY_PROFILE_SQL = f"""
WITH p AS (SELECT user_id, count(*) AS n FROM app_events GROUP BY 1),
d AS (SELECT n, count(*) AS entities FROM p GROUP BY 1)
SELECT n, entities, {pct('entities', 'sum(entities) OVER ()')} AS share_pct FROM d"""

VALUE_COUNTS_SQL = f"""
WITH v AS (SELECT order_status AS value, count(*) AS rows FROM shop_orders WHERE order_status IS NOT NULL GROUP BY 1)
SELECT value, rows, {pct('rows', 'sum(rows) OVER ()')} AS share_pct FROM v"""

LATE_ARRIVAL_REPORT_SQL = """
WITH e AS (SELECT DISTINCT * FROM app_events),
d AS (SELECT CAST(event_time AS DATE) AS event_date, epoch_us(received_at) - epoch_us(event_time) AS us FROM e)
SELECT event_date,
  CASE WHEN us < 3600000000 THEN 'under_1h' WHEN us < 86400000000 THEN '1h_to_1d'
       WHEN us < 604800000000 THEN '1d_to_7d' ELSE 'over_7d' END AS band,
  count(*) AS events, max(us) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY 1, 2"""

RECONCILE_TOTALS_SQL = """
SELECT order_id, product_id, total_price, quantity * unit_price AS derived, total_price - quantity * unit_price AS diff
FROM (SELECT DISTINCT * FROM purchases) WHERE abs(quantity * unit_price - total_price) > 0.01"""

HISTOGRAM_SQL = """
WITH v AS (SELECT settlement_type AS g, last_price AS x FROM flat_ads WHERE last_price IS NOT NULL AND NOT isnan(last_price)),
r AS (SELECT g, min(x) AS lo, max(x) AS hi FROM v GROUP BY 1),
b AS (SELECT v.g, CASE WHEN r.hi = r.lo THEN 1 ELSE least(CAST(floor((v.x - r.lo) / (r.hi - r.lo) * 50) AS BIGINT) + 1, 50) END AS bin,
        count(*) AS rows FROM v JOIN r ON r.g IS NOT DISTINCT FROM v.g GROUP BY 1, 2),
s AS (SELECT g, lo, hi, unnest(range(1, CASE WHEN hi = lo THEN 2 ELSE 51 END)) AS bin FROM r)
SELECT s.g AS group_value, CAST(s.bin AS INTEGER) AS bin,
  CASE WHEN s.hi = s.lo THEN s.lo ELSE s.lo + (s.bin - 1) * ((s.hi - s.lo) / 50.0) END AS lo,
  CASE WHEN s.hi = s.lo OR s.bin = 50 THEN s.hi ELSE s.lo + s.bin * ((s.hi - s.lo) / 50.0) END AS hi,
  CAST(coalesce(b.rows, 0) AS BIGINT) AS rows
FROM s LEFT JOIN b ON b.g IS NOT DISTINCT FROM s.g AND b.bin = s.bin"""

BOX_SUMMARY_SQL = """
WITH v AS (SELECT usage_geo_id_name AS g, hours AS x FROM book_usage WHERE hours IS NOT NULL AND NOT isnan(hours)),
q AS (SELECT g, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY 1)
SELECT q.g AS group_value, count(*) AS n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
  min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
  max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
  count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM v JOIN q ON q.g IS NOT DISTINCT FROM v.g GROUP BY q.g, q.q1, q.median, q.q3"""

MASK_IQR_OUTLIERS_SQL = """
WITH a AS (SELECT DISTINCT * FROM flat_ads),
q AS (SELECT settlement_type, quantile_cont(last_price, 0.25) AS q1, quantile_cont(last_price, 0.75) AS q3
      FROM a WHERE last_price IS NOT NULL AND NOT isnan(last_price) GROUP BY 1)
SELECT a.id, a.settlement_type,
  CASE WHEN a.last_price BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1) THEN a.last_price END AS last_price
FROM a LEFT JOIN q ON q.settlement_type IS NOT DISTINCT FROM a.settlement_type"""

ATTRITION_REPORT_SQL = f"""
WITH c AS (
  SELECT 'app_events_clean' AS job, 0 AS i, 'input' AS step, (SELECT count(*) FROM app_events) AS n
  UNION ALL SELECT 'app_events_clean', 1, 'year_filter', (SELECT count(*) FROM app_events WHERE {year_range('event_time')})
  UNION ALL SELECT 'app_events_clean', 2, 'load_test_account',
    (SELECT count(*) FROM app_events WHERE {year_range('event_time')} AND user_id <> 777)
  UNION ALL SELECT 'app_events_clean', 3, 'repeats', (SELECT count(*) FROM (SELECT DISTINCT user_id, event_time, event_type,
    product_id FROM app_events WHERE {year_range('event_time')} AND user_id <> 777))
  UNION ALL SELECT 'purchases_clean', 0, 'input', (SELECT count(*) FROM purchases)
  UNION ALL SELECT 'purchases_clean', 1, 'year_filter', (SELECT count(*) FROM purchases WHERE {year_range('order_date')})
  UNION ALL SELECT 'purchases_clean', 2, 'repeats',
    (SELECT count(*) FROM (SELECT DISTINCT order_id, product_id FROM purchases WHERE {year_range('order_date')}))
  UNION ALL {FUNDING_STEP_COUNTS}),
l AS (SELECT *, lag(n) OVER (PARTITION BY job ORDER BY i) AS before FROM c)
SELECT job, CAST(i AS INTEGER) AS step_no, step, before AS rows_before, n AS rows_after, before - n AS removed,
  {pct('before - n', 'before')} AS removed_pct
FROM l WHERE i > 0"""
