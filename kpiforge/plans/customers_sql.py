"""Reference SQL (DuckDB) for what customers do next."""

from kpiforge.plans.marketplace_sql import ARPU_BY_MONTH_SQL
from kpiforge.plans.sql_fragments import pct, with_clean

BOUGHT_TOGETHER_SQL = with_clean("""
, b AS (SELECT DISTINCT order_id, product_id FROM pu)
, n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1)
, p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
        FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT p.product_a, p.product_b, ca.product_name AS name_a, cb.product_name AS name_b, p.orders, 100.0 * p.orders / na.n AS share_a_pct,
  100.0 * p.orders / nb.n AS share_b_pct, p.orders * (SELECT count(DISTINCT order_id) FROM b) / (na.n * nb.n) AS lift
FROM p JOIN n na ON na.product_id = p.product_a JOIN n nb ON nb.product_id = p.product_b
LEFT JOIN catalog ca ON ca.product_id = p.product_a LEFT JOIN catalog cb ON cb.product_id = p.product_b""")

ABANDONED_CARTS_SQL = with_clean("""
, e AS (SELECT * FROM ev WHERE event_time < TIMESTAMP '2024-12-01 00:00:00')
, gone AS (SELECT user_id, product_id, event_time AS at FROM e WHERE event_type = 'remove_from_cart'
           UNION ALL SELECT user_id, product_id, order_date FROM pu WHERE order_date < TIMESTAMP '2024-12-01 00:00:00')
, w AS (SELECT a.user_id, a.product_id, min(a.event_time) AS added_at FROM e a
        WHERE a.event_type = 'add_to_cart' AND a.product_id IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM gone g WHERE g.user_id = a.user_id AND g.product_id = a.product_id AND g.at >= a.event_time) GROUP BY 1, 2)
, r AS (SELECT w.user_id, w.product_id, bool_or(e.event_type = 'checkout_start') AS started, bool_or(e.event_type = 'checkout_complete') AS completed
        FROM w JOIN e ON e.user_id = w.user_id AND e.event_time >= w.added_at GROUP BY 1, 2)
SELECT w.user_id, w.product_id, c.product_name, w.added_at,
  CAST(floor((epoch_us(TIMESTAMP '2024-12-01 00:00:00') - epoch_us(w.added_at)) / 86400000000.0) AS BIGINT) AS days_waiting,
  CASE WHEN r.completed THEN 'checkout_complete' WHEN r.started THEN 'checkout_start' ELSE 'cart' END AS reached
FROM w JOIN r ON r.user_id = w.user_id AND r.product_id = w.product_id LEFT JOIN catalog c ON c.product_id = w.product_id""")

UNPAID_CHECKOUTS_SQL = with_clean(f"""
, d AS (SELECT * FROM ev WHERE event_type = 'checkout_complete')
, n AS (SELECT user_id, event_time, lead(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS following
        FROM (SELECT DISTINCT user_id, event_time FROM d))
, p AS (SELECT DISTINCT n.user_id, n.event_time FROM n JOIN purchases b ON b.user_id = n.user_id AND b.order_date >= n.event_time
          AND b.order_date < n.event_time + INTERVAL 24 HOUR AND (n.following IS NULL OR b.order_date < n.following))
SELECT CAST(d.event_time AS DATE) AS event_date, os, device, count(*) AS completions, count(*) FILTER (WHERE p.user_id IS NULL) AS unpaid,
  {pct('count(*) FILTER (WHERE p.user_id IS NULL)', 'count(*)')} AS unpaid_pct
FROM d LEFT JOIN p ON p.user_id = d.user_id AND p.event_time = d.event_time GROUP BY 1, 2, 3""")

REVENUE_DRIVERS_SQL = f"""
WITH m AS ({ARPU_BY_MONTH_SQL}),
o AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(DISTINCT order_id) AS orders FROM purchases GROUP BY 1),
x AS (SELECT m.month, m.revenue AS r, m.active_users AS a, m.payers AS p, o.orders AS o FROM m LEFT JOIN o ON o.month = m.month),
y AS (SELECT x.*, b.r AS r0, b.a AS a0, b.p AS p0, b.o AS o0, x.r > 0 AND b.r > 0 AND x.p > 0 AND b.p > 0 AS ok
      FROM x LEFT JOIN x b ON b.month = x.month - INTERVAL 1 MONTH),
z AS (SELECT *, CASE WHEN ok THEN CASE WHEN r = r0 THEN r ELSE (r - r0) / ln(r / r0) END END AS l FROM y)
SELECT month, r AS revenue, r - r0 AS change, CASE WHEN ok THEN l * ln(a / a0) END AS from_audience, CASE WHEN ok THEN l * ln((p / a) / (p0 / a0)) END AS from_paying_share,
  CASE WHEN ok THEN l * ln((o / p) / (o0 / p0)) END AS from_frequency, CASE WHEN ok THEN l * ln((r / o) / (r0 / o0)) END AS from_order_value FROM z"""
