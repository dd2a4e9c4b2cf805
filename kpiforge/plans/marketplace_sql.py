"""Reference SQL (DuckDB, over the raw tables as views) for the marketplace reports.

Each constant restates one report from its definition; the test suite runs
it next to the Spark job and compares the rows.
"""

from kpiforge.plans.sql_fragments import (EVENTS_CLEAN, PURCHASES_CLEAN, USERS_CLEAN, pct, round2, trim,
                                          with_clean, year_range)

APP_USERS_CLEAN_SQL = USERS_CLEAN
APP_EVENTS_CLEAN_SQL = EVENTS_CLEAN
PURCHASES_CLEAN_SQL = PURCHASES_CLEAN

ACTIVE_USERS_SQL = with_clean("""
SELECT 'day' AS grain, CAST(event_time AS DATE) AS period_start, count(DISTINCT user_id) AS active_users FROM ev GROUP BY 2
UNION ALL
SELECT 'week', CAST(date_trunc('week', event_time) AS DATE), count(DISTINCT user_id) FROM ev GROUP BY 2
UNION ALL
SELECT 'month', CAST(date_trunc('month', event_time) AS DATE), count(DISTINCT user_id) FROM ev GROUP BY 2""")

STICKINESS_SQL = with_clean(f"""
, dau AS (SELECT CAST(event_time AS DATE) AS d, count(DISTINCT user_id) AS n FROM ev GROUP BY 1)
, m AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month, avg(n) AS mean_dau FROM dau GROUP BY 1)
, mau AS (SELECT event_month AS month, count(DISTINCT user_id) AS mau FROM ev GROUP BY 1)
SELECT m.month, m.mean_dau, mau.mau, {round2('100.0 * m.mean_dau / mau.mau')} AS stickiness_pct
FROM m JOIN mau ON m.month = mau.month""")

DAU_ROLLING_MEAN_SQL = with_clean("""
, dau AS (SELECT CAST(event_time AS DATE) AS day, count(DISTINCT user_id) AS active_users FROM ev GROUP BY 1)
SELECT day, active_users, avg(active_users) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_mean
FROM dau""")

EVENT_VOLUME_SQL = with_clean(f"""
, t AS (SELECT event_type, count(*) AS events, count(DISTINCT user_id) AS users FROM ev GROUP BY 1)
SELECT event_type, events, users, {round2('100.0 * events / sum(events) OVER ()')} AS share_pct FROM t""")

MONTHLY_EVENT_PIVOT_SQL = with_clean("""
SELECT event_month,
  count(*) FILTER (WHERE event_type = 'product_view') AS product_view,
  count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart,
  count(*) FILTER (WHERE event_type = 'checkout_start') AS checkout_start,
  count(*) FILTER (WHERE event_type = 'checkout_complete') AS checkout_complete
FROM ev WHERE event_type IN ('product_view', 'add_to_cart', 'checkout_start', 'checkout_complete')
GROUP BY 1""")

REVENUE_TREND_SQL = with_clean(f"""
, m AS (SELECT order_month AS month, sum(total_price) AS gmv, sum(total_price * 0.05) AS revenue FROM pu GROUP BY 1)
, l AS (SELECT *, lag(revenue) OVER (ORDER BY month) AS prev FROM m)
SELECT month, {round2('gmv')} AS gmv, {round2('revenue')} AS revenue,
  {round2('CASE WHEN prev <> 0 THEN 100.0 * (revenue / prev - 1) END')} AS mom_pct FROM l""")

ARPU_BY_MONTH_SQL = with_clean("""
, a AS (SELECT event_month AS month, count(DISTINCT user_id) AS active_users FROM ev GROUP BY 1)
, p AS (SELECT order_month AS month, count(DISTINCT user_id) AS payers, sum(total_price * 0.05) AS revenue FROM pu GROUP BY 1)
SELECT a.month, a.active_users, coalesce(p.payers, 0) AS payers, coalesce(p.revenue, 0.0) AS revenue,
  coalesce(p.revenue, 0.0) / a.active_users AS arpu,
  CASE WHEN coalesce(p.payers, 0) > 0 THEN p.revenue / p.payers END AS arppu,
  100.0 * coalesce(p.payers, 0) / a.active_users AS paying_pct
FROM a LEFT JOIN p ON a.month = p.month""")

REVENUE_PER_BASE_SQL = with_clean(f"""
, r AS (SELECT count(DISTINCT user_id) AS n FROM u WHERE {year_range('registration_date')})
, a AS (SELECT count(DISTINCT user_id) AS n FROM ev)
, p AS (SELECT count(DISTINCT user_id) AS n, coalesce(sum(total_price * 0.05), 0.0) AS rev FROM pu)
SELECT 'registered' AS base, r.n AS users, p.rev / NULLIF(r.n, 0) AS revenue_per_user, CAST(NULL AS DOUBLE) AS lost_pct
FROM r, p
UNION ALL SELECT 'active', a.n, p.rev / NULLIF(a.n, 0), 100.0 * (1 - a.n / NULLIF(r.n, 0)) FROM r, a, p
UNION ALL SELECT 'paying', p.n, p.rev / NULLIF(p.n, 0), 100.0 * (1 - p.n / NULLIF(a.n, 0)) FROM a, p""")

AVERAGE_ORDER_VALUE_SQL = with_clean("""
, o AS (SELECT order_id, min(order_month) AS order_month, sum(total_price) AS v FROM pu GROUP BY 1)
SELECT CAST(NULL AS DATE) AS month, sum(v) AS gross_value, count(*) AS orders, sum(v) / count(*) AS aov,
  quantile_cont(v, 0.5) AS median_order FROM o
UNION ALL
SELECT m.month, m.gross_value, m.orders, m.gross_value / m.rows_ AS aov, md.median_order
FROM (SELECT order_month AS month, sum(total_price) AS gross_value, count(DISTINCT order_id) AS orders,
             count(*) AS rows_ FROM pu GROUP BY 1) m
LEFT JOIN (SELECT order_month AS month, quantile_cont(v, 0.5) AS median_order FROM o GROUP BY 1) md
  ON m.month = md.month""")

ACTIVATION_RATE_SQL = with_clean(f"""
, r AS (SELECT DISTINCT user_id FROM u WHERE {year_range('registration_date')} AND user_id <> 777)
, f AS (SELECT CASE WHEN user_id IN (SELECT user_id FROM ev) THEN 'active' ELSE 'inactive' END AS status FROM r)
, s AS (SELECT * FROM (VALUES ('active'), ('inactive')) t(status))
, c AS (SELECT s.status, count(f.status) AS users FROM s LEFT JOIN f ON f.status = s.status GROUP BY 1)
SELECT status, users, {round2('100.0 * users / NULLIF(sum(users) OVER (), 0)')} AS pct FROM c""")

COHORT_SIZES_SQL = f"""
WITH u AS ({USERS_CLEAN})
SELECT cohort_month, count(DISTINCT user_id) AS users FROM u GROUP BY 1"""

RETENTION_WEEKLY_SQL = with_clean(f"""
, c AS (SELECT user_id, registration_date, cohort_month FROM u WHERE {year_range('registration_date')})
, sz AS (SELECT cohort_month, count(*) AS size, max(registration_date) AS last_reg FROM c GROUP BY 1)
, le AS (SELECT max(event_time) AS last_event FROM ev)
, a AS (SELECT c.cohort_month,
          CAST(floor(floor((epoch_us(e.event_time) - epoch_us(c.registration_date)) / 86400000000.0) / 7) + 1 AS INTEGER) AS week,
          count(DISTINCT c.user_id) AS active
        FROM ev e JOIN c ON e.user_id = c.user_id GROUP BY 1, 2)
, g AS (SELECT cohort_month, size, last_reg, w.week FROM sz, (SELECT unnest([1, 2, 3, 4, 5]) AS week) w)
SELECT g.cohort_month, CAST(g.week AS INTEGER) AS week,
  CAST(CASE WHEN g.week = 1 THEN g.size ELSE coalesce(a.active, 0) END AS BIGINT) AS users,
  CASE WHEN g.week = 1 THEN 100.0 ELSE {pct('coalesce(a.active, 0)', 'g.size')} END AS retention_pct,
  coalesce(g.last_reg + to_days(CAST((g.week - 1) * 7 + 6 AS INTEGER)) <= le.last_event, false) AS is_observable
FROM g LEFT JOIN a ON a.cohort_month = g.cohort_month AND a.week = g.week CROSS JOIN le""")

RETENTION_MONTHLY_SQL = with_clean(f"""
, c AS (SELECT user_id, cohort_month FROM u WHERE {year_range('registration_date')})
, sz AS (SELECT cohort_month, count(*) AS size FROM c GROUP BY 1)
, um AS (SELECT DISTINCT user_id, event_month AS month FROM ev)
, a AS (SELECT c.cohort_month, um.month, count(*) AS active FROM um JOIN c ON um.user_id = c.user_id GROUP BY 1, 2)
, present AS (SELECT DISTINCT month FROM um)
, g AS (SELECT sz.cohort_month, sz.size,
          CAST(unnest(generate_series(CAST(sz.cohort_month AS TIMESTAMP), CAST(l.last AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
        FROM sz, (SELECT max(event_month) AS last FROM ev) l)
SELECT g.cohort_month,
  CAST(12 * (year(g.month) - year(g.cohort_month)) + month(g.month) - month(g.cohort_month) AS INTEGER) AS "offset",
  CAST(coalesce(a.active, 0) AS BIGINT) AS users,
  CASE WHEN p.month IS NOT NULL THEN {pct('coalesce(a.active, 0)', 'g.size')} END AS retention_pct
FROM g LEFT JOIN a ON a.cohort_month = g.cohort_month AND a.month = g.month
LEFT JOIN present p ON p.month = g.month""")

_CAC = """
, b AS (SELECT spend_month AS cohort_month, sum(budget) AS budget FROM channel_budgets GROUP BY 1)
, py AS (SELECT cohort_month, count(DISTINCT user_id) AS payers FROM u
         WHERE user_id IN (SELECT user_id FROM pu) GROUP BY 1)
, cac AS (SELECT b.cohort_month, b.budget, py.payers, b.budget / py.payers AS cac
          FROM b JOIN py ON b.cohort_month = py.cohort_month)
, cacs AS (SELECT *, avg(cac) OVER () AS avg_cac FROM cac)"""

CAC_BY_COHORT_SQL = with_clean(_CAC + """
SELECT cohort_month, budget, payers, cac, avg_cac FROM cacs""")

_LTV = """
, f AS (SELECT user_id, min(order_date) AS first FROM pu GROUP BY 1)
, l AS (SELECT CAST(date_trunc('month', f.first) AS DATE) AS cohort,
          CAST(floor(floor((epoch_us(p.order_date) - epoch_us(f.first)) / 86400000000.0) / 30) + 1 AS INTEGER) AS age,
          p.total_price * 0.05 AS rev
        FROM pu p JOIN f ON p.user_id = f.user_id)
, pa AS (SELECT cohort, age, sum(rev) AS rev FROM l GROUP BY 1, 2
         UNION ALL SELECT NULL, age, sum(rev) FROM l GROUP BY 2)
, py2 AS (SELECT CAST(date_trunc('month', first) AS DATE) AS cohort, count(*) AS payers FROM f GROUP BY 1
          UNION ALL SELECT NULL, count(*) FROM f)
, mx AS (SELECT cohort, max(age) AS m FROM pa GROUP BY 1)
, g AS (SELECT py2.cohort, py2.payers, unnest(range(1, mx.m + 1)) AS age
        FROM py2 JOIN mx ON py2.cohort IS NOT DISTINCT FROM mx.cohort)
, ltv AS (SELECT g.cohort AS cohort_month, CAST(g.age AS INTEGER) AS age, CAST(g.payers AS BIGINT) AS payers,
            sum(coalesce(pa.rev, 0.0)) OVER (PARTITION BY g.cohort ORDER BY g.age
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / g.payers AS cumulative_ltv
          FROM g LEFT JOIN pa ON pa.cohort IS NOT DISTINCT FROM g.cohort AND pa.age = g.age)"""

CUMULATIVE_LTV_SQL = with_clean(_LTV + """
SELECT cohort_month, age, payers, cumulative_ltv FROM ltv""")

MARKETING_ROI_SQL = with_clean(_CAC + """
, lt AS (SELECT sum(total_price * 0.05) / count(DISTINCT user_id) AS ltv FROM pu)
, rows_ AS (SELECT cohort_month, cac FROM cacs UNION ALL SELECT NULL, avg(cac) FROM cacs)
SELECT cohort_month, cac, ltv, ltv / cac AS ltv_cac, 100.0 * (ltv - cac) / cac AS roi_pct FROM rows_, lt""")

PAYBACK_PERIOD_SQL = with_clean(_CAC + _LTV + """
, th AS (SELECT avg(cac) AS threshold FROM cacs)
SELECT cohort_month, any_value(threshold) AS threshold,
  CAST(min(CASE WHEN cumulative_ltv >= threshold THEN age END) AS INTEGER) AS payback_age
FROM ltv, th GROUP BY 1""")

MARKETING_UNIT_ECONOMICS_SQL = with_clean(_CAC + _LTV + """
, lt AS (SELECT sum(total_price * 0.05) / count(DISTINCT user_id) AS ltv FROM pu)
, pb AS (SELECT ltv.cohort_month, CAST(min(CASE WHEN cumulative_ltv >= avg_cac THEN age END) AS INTEGER) AS payback_month
         FROM ltv JOIN cacs ON ltv.cohort_month = cacs.cohort_month WHERE ltv.age <= 12 GROUP BY 1)
SELECT c.cohort_month, c.payers, c.budget, c.cac, lt.ltv, 100.0 * (lt.ltv - c.cac) / c.cac AS roi_pct, pb.payback_month
FROM cacs c CROSS JOIN lt LEFT JOIN pb ON pb.cohort_month = c.cohort_month""")

_STEPS = """
SELECT step_no, step, users,
  CASE WHEN step_no = 1 THEN 100.0 ELSE coalesce({p1}, 0.0) END AS pct_of_previous,
  coalesce({p2}, 0.0) AS pct_of_first
FROM (SELECT *, lag(users) OVER (ORDER BY step_no) AS prev, first_value(users) OVER (ORDER BY step_no) AS first FROM s)"""

FUNNEL_REACH_SQL = with_clean(f"""
, s AS (
  SELECT 1 AS step_no, 'registered' AS step, (SELECT count(DISTINCT user_id) FROM u WHERE {year_range('registration_date')}) AS users
  UNION ALL SELECT 2, 'product_view', (SELECT count(DISTINCT user_id) FROM ev WHERE event_type = 'product_view')
  UNION ALL SELECT 3, 'add_to_cart', (SELECT count(DISTINCT user_id) FROM ev WHERE event_type = 'add_to_cart')
  UNION ALL SELECT 4, 'checkout_start', (SELECT count(DISTINCT user_id) FROM ev WHERE event_type = 'checkout_start')
  UNION ALL SELECT 5, 'checkout_complete', (SELECT count(DISTINCT user_id) FROM ev WHERE event_type = 'checkout_complete')
  UNION ALL SELECT 6, 'purchase', (SELECT count(DISTINCT user_id) FROM pu))""" + _STEPS.format(
    p1=pct("users", "prev"), p2=pct("users", "first")).replace("SELECT step_no", "SELECT CAST(step_no AS INTEGER) AS step_no", 1))

FUNNEL_DEPTH_SQL = with_clean("""
, d AS (SELECT user_id, max(CASE event_type WHEN 'product_view' THEN 1 WHEN 'add_to_cart' THEN 2
                                            WHEN 'checkout_start' THEN 3 WHEN 'checkout_complete' THEN 4 END) AS depth
        FROM ev WHERE event_type IN ('product_view', 'add_to_cart', 'checkout_start', 'checkout_complete') GROUP BY 1)
, s AS (
  SELECT 1 AS step_no, 'product_view' AS step, (SELECT count(*) FROM d WHERE depth >= 1) AS users
  UNION ALL SELECT 2, 'add_to_cart', (SELECT count(*) FROM d WHERE depth >= 2)
  UNION ALL SELECT 3, 'checkout_start', (SELECT count(*) FROM d WHERE depth >= 3)
  UNION ALL SELECT 4, 'checkout_complete', (SELECT count(*) FROM d WHERE depth >= 4)
  UNION ALL SELECT 5, 'purchase', (SELECT count(*) FROM d WHERE user_id IN (SELECT user_id FROM pu)))""" + _STEPS.format(
    p1=pct("users", "prev"), p2=pct("users", "first")).replace("SELECT step_no", "SELECT CAST(step_no AS INTEGER) AS step_no", 1))

_USER_SUMMARY = """
, us AS (
  SELECT u.user_id, u.acq_channel, u.region, u.buyer_segment,
    u.user_id IN (SELECT user_id FROM ev) AS is_active,
    o.n IS NOT NULL AS is_paying,
    CAST(coalesce(o.n, 0) AS BIGINT) AS order_rows, CAST(coalesce(o.orders, 0) AS BIGINT) AS orders,
    coalesce(o.gross, 0.0) AS gross_value, coalesce(o.gross, 0.0) * 0.05 AS revenue
  FROM u LEFT JOIN (SELECT user_id, count(*) AS n, count(DISTINCT order_id) AS orders, sum(total_price) AS gross
                    FROM pu GROUP BY 1) o ON o.user_id = u.user_id
  WHERE u.user_id <> 777)"""

USER_SUMMARY_SQL = with_clean(_USER_SUMMARY + """
SELECT * FROM us""")

SEGMENT_SCORECARD_SQL = with_clean(_USER_SUMMARY + """
, long AS (SELECT 'acq_channel' AS dimension, acq_channel AS segment, * FROM us
           UNION ALL SELECT 'region', region, * FROM us
           UNION ALL SELECT 'buyer_segment', buyer_segment, * FROM us)
SELECT dimension, segment, count(*) AS registered, count(*) FILTER (WHERE is_active) AS active,
  count(*) FILTER (WHERE is_paying) AS paying,
  100.0 * count(*) FILTER (WHERE is_active) / count(*) AS activation_pct,
  100.0 * count(*) FILTER (WHERE is_paying) / count(*) AS conv_registered_pct,
  100.0 * count(*) FILTER (WHERE is_paying AND is_active) / NULLIF(count(*) FILTER (WHERE is_active), 0) AS conv_active_pct,
  sum(gross_value) / NULLIF(sum(orders), 0) AS aov, sum(revenue) / count(*) AS arpu
FROM long WHERE segment IS NOT NULL GROUP BY 1, 2""")

CAC_BY_CHANNEL_SQL = with_clean(_USER_SUMMARY + f"""
, b AS (SELECT lower({trim('acq_channel')}) AS acq_channel, sum(budget) AS budget
        FROM channel_budgets GROUP BY 1)
, p AS (SELECT acq_channel, count(*) FILTER (WHERE is_paying) AS payers FROM us WHERE acq_channel IS NOT NULL GROUP BY 1)
, a AS (SELECT sum(revenue) / NULLIF(count(*) FILTER (WHERE is_paying), 0) AS arppu FROM us)
, j AS (SELECT coalesce(b.acq_channel, p.acq_channel) AS acq_channel, b.budget, CAST(coalesce(p.payers, 0) AS BIGINT) AS payers
        FROM b FULL JOIN p ON b.acq_channel = p.acq_channel)
SELECT acq_channel, budget, payers, budget / NULLIF(payers, 0) AS cac, arppu,
  budget / NULLIF(payers, 0) / NULLIF(arppu, 0) AS cac_over_arppu FROM j, a""")

FIRST_TOUCH_SCORECARD_SQL = with_clean(_USER_SUMMARY + f"""
, ft AS (SELECT user_id, arg_min(device, (event_time, event_id)) AS device FROM ev WHERE device IS NOT NULL GROUP BY 1)
, j AS (SELECT ft.device, us.* EXCLUDE (acq_channel, region, buyer_segment) FROM ft JOIN us ON us.user_id = ft.user_id)
, g AS (SELECT device, count(*) AS users, count(*) FILTER (WHERE is_paying) AS paying, sum(orders) AS orders_,
          sum(gross_value) AS gross, sum(revenue) AS rev FROM j GROUP BY 1)
SELECT device, users, {round2('100.0 * users / sum(users) OVER ()')} AS share_pct, paying,
  100.0 * paying / users AS conversion_pct, gross / NULLIF(orders_, 0) AS aov, rev / users AS arpu FROM g""")

CATEGORY_SCORECARD_SQL = with_clean("""
, c AS (SELECT category_name, count(DISTINCT order_id) AS orders, sum(total_price) AS gross_value FROM pu
        WHERE category_name IS NOT NULL GROUP BY 1)
SELECT category_name, orders, gross_value, gross_value * 0.05 AS revenue, gross_value / orders AS aov,
  100.0 * gross_value * 0.05 / sum(gross_value * 0.05) OVER () AS revenue_share_pct,
  CAST(row_number() OVER (ORDER BY gross_value * 0.05 DESC, category_name) AS INTEGER) AS rank
FROM c""")

TOP_PRODUCTS_SQL = with_clean("""
, p AS (SELECT product_id, any_value(product_name) AS product_name, sum(total_price * 0.05) AS revenue,
          count(DISTINCT user_id) AS buyers FROM pu GROUP BY 1)
SELECT * FROM (
  SELECT 'revenue' AS measure, CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
         product_id, product_name, revenue, buyers FROM p) WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'buyers' AS measure, CAST(row_number() OVER (ORDER BY buyers DESC, product_id) AS INTEGER) AS rank,
         product_id, product_name, revenue, buyers FROM p) WHERE rank <= 10""")

CONVERSION_RATES_SQL = with_clean(f"""
, r AS (SELECT user_id, cohort_month, user_id IN (SELECT user_id FROM pu) AS paid FROM u WHERE {year_range('registration_date')})
, months AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month)
, a AS (SELECT event_month AS month, count(DISTINCT user_id) AS n FROM ev GROUP BY 1)
, p AS (SELECT order_month AS month, count(DISTINCT user_id) AS n FROM pu GROUP BY 1)
, g AS (SELECT cohort_month AS month, count(*) AS n, count(*) FILTER (WHERE paid) AS k FROM r GROUP BY 1)
, rows_ AS (
  SELECT CAST(NULL AS DATE) AS month, (SELECT count(DISTINCT user_id) FROM ev) AS active_users,
    (SELECT count(DISTINCT user_id) FROM pu) AS payers, (SELECT count(*) FROM r) AS registered,
    (SELECT count(*) FILTER (WHERE paid) FROM r) AS registered_payers
  UNION ALL
  SELECT months.month, coalesce(a.n, 0), coalesce(p.n, 0), coalesce(g.n, 0), coalesce(g.k, 0)
  FROM months LEFT JOIN a ON a.month = months.month LEFT JOIN p ON p.month = months.month
  LEFT JOIN g ON g.month = months.month)
SELECT month, active_users, payers, registered, registered_payers,
  100.0 * payers / NULLIF(active_users, 0) AS from_active_pct,
  100.0 * registered_payers / NULLIF(registered, 0) AS from_registered_pct,
  100.0 * payers / NULLIF(active_users, 0) - 100.0 * registered_payers / NULLIF(registered, 0) AS gap_pts
FROM rows_""")

_FUNNEL_FLAGS = """bool_or(event_type = 'product_view') AS product_view, bool_or(event_type = 'add_to_cart') AS add_to_cart,
  bool_or(event_type = 'checkout_start') AS checkout_start, bool_or(event_type = 'checkout_complete') AS checkout_complete"""
_FUNNEL_COUNTS = """count(*) FILTER (WHERE product_view) AS product_view, count(*) FILTER (WHERE add_to_cart) AS add_to_cart,
  count(*) FILTER (WHERE checkout_start) AS checkout_start, count(*) FILTER (WHERE checkout_complete) AS checkout_complete"""

FUNNEL_BY_SEGMENT_SQL = with_clean(f"""
, su AS (SELECT user_id, 'acq_channel' AS dimension, acq_channel AS segment, registration_date FROM u WHERE acq_channel IS NOT NULL
         UNION ALL SELECT user_id, 'region', region, registration_date FROM u WHERE region IS NOT NULL)
, fe AS (SELECT * FROM ev WHERE event_type IN ('product_view', 'add_to_cart', 'checkout_start', 'checkout_complete'))
, fl AS (SELECT user_id, {_FUNNEL_FLAGS} FROM fe GROUP BY 1)
, buy AS (SELECT DISTINCT user_id FROM pu)
, us AS (SELECT su.*, fl.product_view, fl.add_to_cart, fl.checkout_start, fl.checkout_complete,
           su.user_id IN (SELECT user_id FROM buy) AS purchase FROM su LEFT JOIN fl ON fl.user_id = su.user_id)
, w1 AS (SELECT dimension, segment, 'registered' AS base_name,
           count(*) FILTER (WHERE {year_range('registration_date')}) AS base, {_FUNNEL_COUNTS},
           count(*) FILTER (WHERE purchase) AS purchase FROM us GROUP BY 1, 2)
, dv AS (SELECT DISTINCT user_id, device AS segment FROM ev WHERE device IS NOT NULL)
, dfl AS (SELECT user_id, device AS segment, {_FUNNEL_FLAGS} FROM fe WHERE device IS NOT NULL GROUP BY 1, 2)
, dj AS (SELECT dv.*, dfl.product_view, dfl.add_to_cart, dfl.checkout_start, dfl.checkout_complete,
           dv.user_id IN (SELECT user_id FROM buy) AS purchase
         FROM dv LEFT JOIN dfl ON dfl.user_id = dv.user_id AND dfl.segment = dv.segment)
, w2 AS (SELECT 'device' AS dimension, segment, 'active' AS base_name, count(*) AS base, {_FUNNEL_COUNTS},
           count(*) FILTER (WHERE purchase) AS purchase FROM dj GROUP BY 2)
, w AS (SELECT * FROM w1 UNION ALL SELECT * FROM w2)
, s AS (SELECT dimension, segment, 1 AS step_no, base_name AS step, base AS users FROM w
        UNION ALL SELECT dimension, segment, 2, 'product_view', product_view FROM w
        UNION ALL SELECT dimension, segment, 3, 'add_to_cart', add_to_cart FROM w
        UNION ALL SELECT dimension, segment, 4, 'checkout_start', checkout_start FROM w
        UNION ALL SELECT dimension, segment, 5, 'checkout_complete', checkout_complete FROM w
        UNION ALL SELECT dimension, segment, 6, 'purchase', purchase FROM w)
, l AS (SELECT *, lag(users) OVER (PARTITION BY dimension, segment ORDER BY step_no) AS prev,
          first_value(users) OVER (PARTITION BY dimension, segment ORDER BY step_no) AS first FROM s)
SELECT dimension, segment, CAST(step_no AS INTEGER) AS step_no, step, CAST(users AS BIGINT) AS users,
  CASE WHEN step_no = 1 THEN 100.0 ELSE coalesce({pct('users', 'prev')}, 0.0) END AS pct_of_previous,
  coalesce({pct('users', 'first')}, 0.0) AS pct_of_first
FROM l""")

LINEAR_TREND_SQL = with_clean(f"""
, m AS (SELECT order_month AS month, {round2('sum(total_price * 0.05)')} AS revenue FROM pu GROUP BY 1)
, x AS (SELECT month, CAST(row_number() OVER (ORDER BY month) - 1 AS INTEGER) AS x, revenue FROM m)
, f AS (SELECT regr_slope(revenue, x) AS slope, regr_intercept(revenue, x) AS intercept FROM x)
SELECT month, x, revenue, intercept + slope * x AS fitted, slope, intercept FROM x, f""")

EVENTS_STREAM_UPSERT_SQL = EVENTS_CLEAN
PURCHASES_STREAM_UPSERT_SQL = PURCHASES_CLEAN
LIVE_ACTIVE_USERS_SQL = with_clean("""
SELECT CAST(event_time AS DATE) AS day, count(DISTINCT user_id) AS active_users FROM ev GROUP BY 1""")

_REFRESHED = [("app_users_clean", APP_USERS_CLEAN_SQL), ("app_events_clean", APP_EVENTS_CLEAN_SQL),
              ("purchases_clean", PURCHASES_CLEAN_SQL), ("active_users", ACTIVE_USERS_SQL),
              ("arpu_by_month", ARPU_BY_MONTH_SQL), ("retention_weekly", RETENTION_WEEKLY_SQL),
              ("cac_by_cohort", CAC_BY_COHORT_SQL), ("cumulative_ltv", CUMULATIVE_LTV_SQL),
              ("segment_scorecard", SEGMENT_SCORECARD_SQL), ("funnel_reach", FUNNEL_REACH_SQL)]

MARKETPLACE_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS rows_written" for name, sql in _REFRESHED)

RETENTION_BY_CHANNEL_SQL = with_clean(f"""
, c AS (SELECT user_id, registration_date, acq_channel FROM u WHERE {year_range('registration_date')} AND acq_channel IS NOT NULL)
, sz AS (SELECT acq_channel, count(*) AS size, max(registration_date) AS last_reg FROM c GROUP BY 1)
, le AS (SELECT max(event_time) AS last_event FROM ev)
, a AS (SELECT c.acq_channel,
          CAST(floor(floor((epoch_us(e.event_time) - epoch_us(c.registration_date)) / 86400000000.0) / 7) + 1 AS INTEGER) AS week,
          count(DISTINCT c.user_id) AS active
        FROM ev e JOIN c ON e.user_id = c.user_id GROUP BY 1, 2)
, g AS (SELECT acq_channel, size, last_reg, w.week FROM sz, (SELECT unnest([1, 2, 3, 4, 5]) AS week) w)
SELECT g.acq_channel, CAST(g.week AS INTEGER) AS week,
  CAST(CASE WHEN g.week = 1 THEN g.size ELSE coalesce(a.active, 0) END AS BIGINT) AS users,
  CASE WHEN g.week = 1 THEN 100.0 ELSE {pct('coalesce(a.active, 0)', 'g.size')} END AS retention_pct,
  coalesce(g.last_reg + to_days(CAST((g.week - 1) * 7 + 6 AS INTEGER)) <= le.last_event, false) AS is_observable
FROM g LEFT JOIN a ON a.acq_channel = g.acq_channel AND a.week = g.week CROSS JOIN le""")

REPEAT_PURCHASE_RATE_SQL = with_clean(f"""
, pu1 AS (SELECT user_id, min(order_date) AS first, count(DISTINCT order_id) AS n FROM pu GROUP BY 1)
SELECT CAST(date_trunc('month', first) AS DATE) AS cohort_month, count(*) AS payers,
  count(*) FILTER (WHERE n >= 2) AS repeat_payers, {pct('count(*) FILTER (WHERE n >= 2)', 'count(*)')} AS repeat_pct
FROM pu1 GROUP BY 1""")

COHORT_LTV_MATRIX_SQL = with_clean(f"""
, c AS (SELECT user_id, registration_date, cohort_month FROM u WHERE {year_range('registration_date')})
, po AS (SELECT user_id, order_date, sum(total_price * 0.05) AS rev FROM pu GROUP BY 1, 2)
, l AS (SELECT c.cohort_month, c.user_id,
          CAST(floor(greatest(floor((epoch_us(po.order_date) - epoch_us(c.registration_date)) / 86400000000.0), 0) / 30) + 1
               AS INTEGER) AS age, po.rev
        FROM po JOIN c ON po.user_id = c.user_id)
, pa AS (SELECT cohort_month, age, sum(rev) AS rev FROM l GROUP BY 1, 2)
, sz AS (SELECT cohort_month, count(*) AS cohort_users FROM c GROUP BY 1)
, py AS (SELECT cohort_month, count(DISTINCT user_id) AS payers, max(age) AS m FROM l GROUP BY 1)
, b AS (SELECT spend_month AS cohort_month, sum(budget) AS budget FROM channel_budgets GROUP BY 1)
, g AS (SELECT sz.cohort_month, sz.cohort_users, coalesce(py.payers, 0) AS payers, b.budget,
          unnest(range(1, coalesce(py.m, 1) + 1)) AS age
        FROM sz LEFT JOIN py ON sz.cohort_month = py.cohort_month LEFT JOIN b ON sz.cohort_month = b.cohort_month)
, m AS (SELECT g.cohort_month, CAST(g.age AS INTEGER) AS age, CAST(g.cohort_users AS BIGINT) AS cohort_users,
          CAST(g.payers AS BIGINT) AS payers, g.budget, g.budget / NULLIF(g.payers, 0) AS cac,
          sum(coalesce(pa.rev, 0.0)) OVER (PARTITION BY g.cohort_month ORDER BY g.age
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
        FROM g LEFT JOIN pa ON pa.cohort_month = g.cohort_month AND pa.age = g.age)
SELECT *, cumulative_revenue / NULLIF(cohort_users, 0) AS ltv_per_user,
  cumulative_revenue / NULLIF(payers, 0) AS ltv_per_payer,
  cumulative_revenue / NULLIF(payers, 0) / NULLIF(cac, 0) AS ltv_cac
FROM m""")
