"""Reference SQL (DuckDB, over the raw tables as views) for the second shop's marts and reports."""

from kpiforge.plans.sql_fragments import REVIEWS_CLEAN, pct, round2, trim


def _ts(c: str) -> str:
    return f"TRY_CAST(NULLIF({trim(c)}, '') AS TIMESTAMP)"


def _trunc_days(a: str, b: str) -> str:
    """Whole 24-hour days from a to b, truncated toward zero."""
    return f"CAST(trunc((epoch_us({b}) - epoch_us({a})) / 86400000000.0) AS BIGINT)"


def _money_per(total: str, n: str) -> str:
    """Money per item in whole cents, halves rounded up, without leaving whole numbers."""
    return f"CAST(((2 * CAST({total} * 100 AS HUGEINT) + {n}) // (2 * {n})) * 0.01 AS DECIMAL(38,2))"


REVIEW_SCORES_CLEAN_SQL = REVIEWS_CLEAN

_DELIVERY_ROWS = f"""
o AS (SELECT order_id, customer_id, customer_state, order_status,
        {_ts('order_purchase_timestamp')} AS purchased_at, {_ts('order_delivered_customer_date')} AS delivered_at,
        {_ts('order_estimated_delivery_date')} AS estimated_at FROM shop_orders),
r AS ({REVIEWS_CLEAN}),
drows AS (
  SELECT CAST(year(o.purchased_at) AS INTEGER) AS year, CAST(month(o.purchased_at) AS INTEGER) AS month,
    o.customer_state, o.order_id, r.review_score, o.delivered_at > o.estimated_at AS is_late,
    CASE WHEN o.delivered_at > o.estimated_at THEN {_trunc_days('o.estimated_at', 'o.delivered_at')} ELSE 0 END AS delay_days,
    {_trunc_days('o.purchased_at', 'o.delivered_at')} AS delivery_days,
    {_trunc_days('o.purchased_at', 'o.estimated_at')} AS promised_days
  FROM o JOIN r ON r.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND o.purchased_at IS NOT NULL AND o.delivered_at IS NOT NULL
    AND o.estimated_at IS NOT NULL)"""

_DELIVERY_MART = _DELIVERY_ROWS + f""",
dm AS (
  SELECT year, month, customer_state, count(*) AS total_orders, count(DISTINCT order_id) AS distinct_orders,
    count(*) FILTER (WHERE is_late) AS late_orders, {pct('count(*) FILTER (WHERE is_late)', 'count(*)')} AS late_pct,
    {round2('avg(delay_days)')} AS avg_delay_days, {round2('avg(delivery_days)')} AS avg_delivery_days,
    {round2('avg(promised_days)')} AS avg_promised_days, {round2('avg(review_score)')} AS avg_score
  FROM drows GROUP BY 1, 2, 3)"""

DELIVERY_MART_SQL = "WITH " + _DELIVERY_MART + "\nSELECT * FROM dm"

_SALES_MART = f"""
so AS (SELECT order_id, customer_id, customer_state, {_ts('order_purchase_timestamp')} AS purchased_at
       FROM shop_orders WHERE order_status = 'delivered' AND customer_state IS NOT NULL),
ot AS (SELECT order_id, sum(price + freight_value) AS order_value FROM shop_lines GROUP BY 1),
sm0 AS (SELECT CAST(year(so.purchased_at) AS INTEGER) AS year, CAST(month(so.purchased_at) AS INTEGER) AS month,
          so.customer_state, count(DISTINCT so.order_id) AS orders,
          CAST(sum(ot.order_value) AS DECIMAL(38,2)) AS revenue, count(DISTINCT so.customer_id) AS customers
        FROM so JOIN ot ON ot.order_id = so.order_id GROUP BY 1, 2, 3),
sm AS (SELECT year, month, customer_state, orders, revenue,
         {_money_per('revenue', 'orders')} AS aov, customers,
         {_money_per('revenue', 'customers')} AS revenue_per_customer FROM sm0)"""

SALES_MART_SQL = "WITH " + _SALES_MART + "\nSELECT * FROM sm"

_SELLER_MART = f"""
sr AS ({REVIEWS_CLEAN}),
srows AS (SELECT l.seller_id, l.seller_state, l.order_id, sr.review_score FROM shop_lines l
          JOIN sr ON sr.order_id = l.order_id
          WHERE l.order_id IN (SELECT order_id FROM shop_orders WHERE order_status = 'delivered')),
sel AS (SELECT seller_id, max(seller_state) AS seller_state, count(*) AS total_orders,
          count(DISTINCT order_id) AS distinct_orders, {round2('avg(review_score)')} AS avg_score,
          count(*) FILTER (WHERE review_score <= 2) AS negative, count(*) FILTER (WHERE review_score >= 4) AS positive,
          {pct('count(*) FILTER (WHERE review_score <= 2)', 'count(*)')} AS negative_rate,
          {pct('count(*) FILTER (WHERE review_score >= 4)', 'count(*)')} AS positive_rate
        FROM srows GROUP BY 1)"""

SELLER_MART_SQL = "WITH " + _SELLER_MART + "\nSELECT * FROM sel"

POOLED_LATE_RATE_SQL = "WITH " + _DELIVERY_MART + f""",
m AS (SELECT year, month, sum(total_orders) AS orders, sum(late_orders) AS late FROM dm GROUP BY 1, 2 HAVING sum(total_orders) >= 20),
s AS (SELECT customer_state, sum(total_orders) AS orders, sum(late_orders) AS late FROM dm
      WHERE customer_state IS NOT NULL GROUP BY 1 HAVING sum(total_orders) >= 20),
sr AS (SELECT *, {pct('late', 'orders')} AS late_pct FROM s),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY late_pct DESC, customer_state) AS INTEGER) AS rank FROM sr)
SELECT 'month' AS scope, year, month, CAST(NULL AS VARCHAR) AS customer_state, CAST(orders AS BIGINT) AS orders,
  CAST(late AS BIGINT) AS late, {pct('late', 'orders')} AS late_pct, CAST(NULL AS INTEGER) AS rank FROM m
UNION ALL
SELECT 'state', CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), customer_state, CAST(orders AS BIGINT), CAST(late AS BIGINT),
  late_pct, rank FROM ranked WHERE rank <= 10"""

DELAY_TIERS_SQL = "WITH " + _DELIVERY_MART + """,
s AS (SELECT customer_state, sum(total_orders) AS orders, avg(late_pct) AS mean_late_pct FROM dm
      WHERE customer_state IS NOT NULL GROUP BY 1 HAVING sum(total_orders) >= 20)
SELECT customer_state, CAST(orders AS BIGINT) AS orders, mean_late_pct,
  CASE WHEN mean_late_pct < 5 THEN 'low' WHEN mean_late_pct < 10 THEN 'medium' WHEN mean_late_pct < 20 THEN 'high'
       ELSE 'critical' END AS tier FROM s"""

WORST_STATES_SERIES_SQL = "WITH " + _DELIVERY_MART + f""",
s AS (SELECT customer_state, sum(total_orders) AS orders, sum(late_orders) AS late FROM dm
      WHERE customer_state IS NOT NULL GROUP BY 1 HAVING sum(total_orders) >= 20),
w AS (SELECT customer_state FROM s ORDER BY {pct('late', 'orders')} DESC, customer_state LIMIT 3)
SELECT customer_state, year, month, total_orders, late_pct, avg_score FROM dm
WHERE total_orders >= 20 AND customer_state IN (SELECT customer_state FROM w)"""

SALES_SUMMARY_SQL = "WITH " + _SALES_MART + """,
m AS (SELECT year, month, sum(orders) AS orders, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
        sum(customers) AS customer_months FROM sm GROUP BY 1, 2),
s AS (SELECT customer_state, sum(orders) AS orders, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
        sum(customers) AS customer_months FROM sm GROUP BY 1 ORDER BY revenue DESC, customer_state LIMIT 10)
SELECT 'month' AS scope, year, month, CAST(NULL AS VARCHAR) AS customer_state, CAST(orders AS BIGINT) AS orders, revenue,
  CAST(customer_months AS BIGINT) AS customer_months, CAST(round(revenue / orders, 2) AS DECIMAL(38,2)) AS aov FROM m
UNION ALL
SELECT 'state', CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), customer_state, CAST(orders AS BIGINT), revenue,
  CAST(customer_months AS BIGINT), CAST(round(revenue / orders, 2) AS DECIMAL(38,2)) FROM s"""

LIKE_FOR_LIKE_GROWTH_SQL = "WITH " + _SALES_MART + f""",
s AS (SELECT customer_state,
        CAST(sum(revenue) FILTER (WHERE year = 2017) AS DECIMAL(38,2)) AS base_revenue,
        CAST(sum(revenue) FILTER (WHERE year = 2018) AS DECIMAL(38,2)) AS current_revenue
      FROM sm WHERE month BETWEEN 1 AND 8 GROUP BY 1),
b AS (SELECT * FROM s WHERE base_revenue IS NOT NULL AND current_revenue IS NOT NULL),
t AS (SELECT CAST(NULL AS VARCHAR) AS customer_state, CAST(sum(base_revenue) AS DECIMAL(38,2)) AS base_revenue,
        CAST(sum(current_revenue) AS DECIMAL(38,2)) AS current_revenue FROM b HAVING count(*) > 0),
a AS (SELECT * FROM b UNION ALL SELECT * FROM t)
SELECT customer_state, base_revenue, current_revenue,
  {round2('100.0 * (CAST(current_revenue AS DOUBLE) / NULLIF(CAST(base_revenue AS DOUBLE), 0) - 1)')} AS growth_pct FROM a"""

TOP_STATES_WITH_OTHER_SQL = "WITH " + _SALES_MART + f""",
s AS (SELECT customer_state, sum(revenue) AS revenue FROM sm GROUP BY 1),
t AS (SELECT customer_state FROM s ORDER BY revenue DESC, customer_state LIMIT 5),
g AS (SELECT CASE WHEN customer_state IN (SELECT customer_state FROM t) THEN customer_state ELSE 'Other' END AS label,
        CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM s GROUP BY 1)
SELECT label, revenue, {round2('100.0 * CAST(revenue AS DOUBLE) / sum(CAST(revenue AS DOUBLE)) OVER ()')} AS share_pct FROM g"""

HIERARCHICAL_AOV_SQL = "WITH " + _SALES_MART + """,
r AS (SELECT year, customer_state, sum(orders) AS orders, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
        grouping(year, customer_state) AS gid FROM sm GROUP BY ROLLUP (year, customer_state))
SELECT CASE gid WHEN 0 THEN 'state' WHEN 1 THEN 'year' ELSE 'total' END AS level, year, customer_state,
  CAST(orders AS BIGINT) AS orders, revenue, CAST(round(revenue / orders, 2) AS DECIMAL(38,2)) AS aov FROM r"""

KPI_SUMMARY_SQL = "WITH " + _SALES_MART + ", " + _DELIVERY_ROWS + """,
s AS (SELECT CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, sum(orders) AS orders FROM sm),
d AS (SELECT 100.0 * count(*) FILTER (WHERE is_late) / NULLIF(count(*), 0) AS late_pct, avg(review_score) AS avg_score FROM drows)
SELECT revenue, CAST(orders AS BIGINT) AS orders, CAST(round(revenue / orders, 2) AS DECIMAL(38,2)) AS aov, late_pct, avg_score
FROM s, d"""

_TIERS = """
tiers AS (SELECT seller_id, seller_state, total_orders, avg_score,
            CASE WHEN total_orders < 5 THEN 'insufficient' WHEN avg_score >= 4.5 THEN 'excellent'
                 WHEN avg_score >= 4 THEN 'good' WHEN avg_score >= 3 THEN 'average' ELSE 'problematic' END AS tier
          FROM sel)"""

SELLER_TIERS_SQL = "WITH " + _SELLER_MART + "," + _TIERS + "\nSELECT * FROM tiers"

PROBLEM_SELLER_SHARE_SQL = "WITH " + _SELLER_MART + "," + _TIERS + f"""
SELECT seller_state, count(*) AS sellers, count(*) FILTER (WHERE tier = 'problematic') AS problematic,
  {pct("count(*) FILTER (WHERE tier = 'problematic')", 'count(*)')} AS share_pct
FROM tiers GROUP BY 1 HAVING count(*) FILTER (WHERE tier = 'problematic') > 0"""

SCORE_BY_VOLUME_SQL = "WITH " + _SELLER_MART + """
SELECT band, count(*) AS sellers, CAST(sum(total_orders) AS BIGINT) AS orders, avg(avg_score) AS mean_score,
  quantile_cont(avg_score, 0.5) AS median_score, stddev_samp(avg_score) AS std_score
FROM (SELECT *, CASE WHEN total_orders < 5 THEN '1-4' WHEN total_orders < 20 THEN '5-19' WHEN total_orders < 50 THEN '20-49'
                     WHEN total_orders < 100 THEN '50-99' ELSE '100+' END AS band FROM sel) GROUP BY 1"""

NEGATIVE_RATE_BY_STATE_SQL = "WITH " + _SELLER_MART + f"""
SELECT seller_state, count(*) AS sellers, CAST(sum(total_orders) AS BIGINT) AS orders,
  {round2('avg(negative_rate)')} AS mean_negative_rate FROM sel WHERE total_orders >= 5 GROUP BY 1"""

CRITICAL_SELLERS_SQL = "WITH " + _SELLER_MART + """
SELECT CAST(row_number() OVER (ORDER BY total_orders DESC, seller_id) AS INTEGER) AS rank, seller_id, seller_state,
  total_orders, avg_score, negative_rate
FROM sel WHERE total_orders >= 10 AND avg_score < 3 ORDER BY total_orders DESC, seller_id LIMIT 10"""

_CELL = "concat_ws('-', CAST(year AS VARCHAR), lpad(CAST(month AS VARCHAR), 2, '0'), coalesce(customer_state, ''))"

ANOMALOUS_CELLS_SQL = "WITH " + _DELIVERY_MART + ", " + _SALES_MART + ", " + _SELLER_MART + f"""
SELECT 'all_late' AS rule, {_CELL} AS cell, false AS small_sample FROM dm WHERE late_pct = 100
UNION ALL SELECT 'never_late_low_score', {_CELL}, false FROM dm WHERE late_orders = 0 AND avg_score < 3
UNION ALL SELECT 'high_aov', {_CELL}, orders < 20 FROM sm WHERE aov > 500
UNION ALL SELECT 'single_order_score_1', seller_id, false FROM sel WHERE total_orders = 1 AND avg_score = 1"""

THRESHOLD_ALERTS_SQL = "WITH " + _DELIVERY_MART + ", " + _SELLER_MART + f"""
SELECT 'late_rate' AS alert, {_CELL} AS subject, late_pct AS value FROM dm WHERE late_pct > 15
UNION ALL SELECT 'negative_rate', seller_id, negative_rate FROM sel WHERE negative_rate > 30 AND total_orders >= 10"""

FLAG_MIN_SUPPORT_SQL = "WITH " + _DELIVERY_MART + ", " + _SELLER_MART + """
SELECT 'delivery' AS mart, customer_state AS group_value, CAST(sum(total_orders) AS BIGINT) AS n,
  sum(total_orders) >= 20 AS supported FROM dm GROUP BY 2
UNION ALL SELECT 'seller', seller_id, total_orders, total_orders >= 10 FROM sel"""

MART_EXTRACTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS mart, (SELECT count(*) FROM ({sql})) AS rows_written, '{header}' AS header"
    for name, sql, header in [
        ("delivery", DELIVERY_MART_SQL, "year,month,customer_state,total_orders,distinct_orders,late_orders,late_pct,"
                                        "avg_delay_days,avg_delivery_days,avg_promised_days,avg_score"),
        ("sales", SALES_MART_SQL, "year,month,customer_state,orders,revenue,aov,customers,revenue_per_customer"),
        ("seller", SELLER_MART_SQL, "seller_id,seller_state,total_orders,distinct_orders,avg_score,negative,positive,"
                                    "negative_rate,positive_rate")])


def _item(stage: str, table: str, item: str, rows: str) -> str:
    return f"SELECT '{stage}' AS stage, '{table}' AS table_name, '{item}' AS item, CAST(({rows}) AS BIGINT) AS rows"


_KEYS = {"dm": "year, month, customer_state", "sm": "year, month, customer_state", "sel": "seller_id"}
_MARTS = {"delivery_mart": "dm", "sales_mart": "sm", "seller_mart": "sel"}
SHOP_REFRESH_SQL = "WITH " + _DELIVERY_MART + "," + _SALES_MART + "," + _SELLER_MART + "\n" + "\nUNION ALL ".join(
    [_item("written", name, "rows", f"SELECT count(*) FROM {t}") for name, t in _MARTS.items()]
    + [_item("check", name, "duplicate_key", f"SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM {t} GROUP BY {_KEYS[t]})") for name, t in _MARTS.items()]
    + [_item("check", name, "score_range", f"SELECT count(*) FROM {_MARTS[name]} WHERE avg_score NOT BETWEEN 1 AND 5") for name in ("delivery_mart", "seller_mart")]
    + [_item("check", "delivery_mart", "rate_range", "SELECT count(*) FROM dm WHERE late_pct NOT BETWEEN 0 AND 100"),
       _item("check", "seller_mart", "rate_range", "SELECT count(*) FROM sel WHERE negative_rate NOT BETWEEN 0 AND 100 OR positive_rate NOT BETWEEN 0 AND 100"),
       _item("check", "sales_mart", "no_revenue", "SELECT count(*) FROM sm WHERE orders > 0 AND revenue = 0"),
       _item("check", "sales_mart", "aov_mismatch", "SELECT count(*) FROM sm WHERE abs(aov - revenue / orders) > 0.01"),
       _item("quarantine", "shop_lines", "unknown_order", "SELECT count(*) FROM shop_lines l WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)"),
       _item("quarantine", "shop_reviews", "unknown_order", "SELECT count(*) FROM shop_reviews l WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)"),
       _item("quarantine", "shop_reviews", "bad_score", f"SELECT count(*) - (SELECT count(*) FROM ({REVIEWS_CLEAN})) FROM shop_reviews"),
       _item("quarantine", "shop_orders", "no_delivery_date", "SELECT count(*) FROM shop_orders WHERE order_status = 'delivered' AND coalesce(order_delivered_customer_date, '') = ''")])
