"""Reference SQL (DuckDB) for the A/B-test reports that need no distribution tails."""

from kpiforge.plans.sql_fragments import pct, trim

_PARTS = f"""
ca AS (SELECT DISTINCT user_id, ab_test, upper({trim('arm')}) AS arm, device, assigned_at FROM test_assignments),
bad AS (SELECT user_id FROM (SELECT user_id, ab_test, count(DISTINCT arm) AS arms FROM ca GROUP BY 1, 2)
        GROUP BY 1 HAVING count(*) > 1 OR max(arms) > 1),
part AS (SELECT ab_test, user_id, arg_min(arm, (assigned_at, device)) AS arm, arg_min(device, (assigned_at, device)) AS device,
           min(assigned_at) AS assigned_at
         FROM ca WHERE user_id NOT IN (SELECT user_id FROM bad) GROUP BY 1, 2)"""

_EVENTS = """,
ev AS (SELECT DISTINCT event_id, user_id, event_time, event_type FROM app_events WHERE user_id <> 777),
tagged AS (SELECT ev.event_id, ev.user_id, ev.event_time, ev.event_type, p.arm, p.device, p.assigned_at
           FROM ev JOIN part p ON p.user_id = ev.user_id AND p.ab_test = 'checkout_redesign')"""

OVERLAP_REPORT_SQL = f"""
WITH ca AS (SELECT DISTINCT user_id, ab_test, upper({trim('arm')}) AS arm, device, assigned_at FROM test_assignments),
pt AS (SELECT user_id, ab_test, count(DISTINCT arm) AS arms FROM ca GROUP BY 1, 2),
pu AS (SELECT user_id, count(*) > 1 AS in_tests, max(arms) > 1 AS in_arms FROM pt GROUP BY 1),
k AS (SELECT 'tests' AS kind, count(*) FILTER (WHERE in_tests) AS users, count(*) AS n FROM pu
      UNION ALL SELECT 'arms', count(*) FILTER (WHERE in_arms), count(*) FROM pu
      UNION ALL SELECT 'any', count(*) FILTER (WHERE in_tests OR in_arms), count(*) FROM pu)
SELECT kind, users, {pct('users', 'n')} AS share_pct FROM k"""

ARM_BALANCE_SQL = "WITH " + _PARTS + f""",
c AS (SELECT ab_test, device, arm, count(*) AS users FROM part GROUP BY 1, 2, 3
      UNION ALL SELECT ab_test, 'all', arm, count(*) FROM part GROUP BY 1, 3)
SELECT ab_test, device, arm, users, {pct('users', 'sum(users) OVER (PARTITION BY ab_test, device)')} AS share_pct FROM c"""

PARTICIPANT_COVERAGE_SQL = "WITH " + _PARTS + " UNION ALL ".join(f"""
SELECT '{t}' AS source, count(DISTINCT user_id) AS missing_users, count(*) = 0 AS covered
FROM part WHERE user_id NOT IN (SELECT user_id FROM {t} WHERE user_id IS NOT NULL)""" for t in ("app_users", "app_events"))

SAMPLE_SUFFICIENCY_SQL = "WITH " + _PARTS + """
SELECT ab_test, arm, count(*) AS actual, CAST(3762 AS BIGINT) AS required, count(*) >= 3762 AS sufficient
FROM part GROUP BY 1, 2"""

EXPERIMENT_EVENTS_SQL = "WITH " + _PARTS + _EVENTS + "\nSELECT * FROM tagged"

WITHIN_HORIZON_SQL = "WITH " + _PARTS + _EVENTS + """
SELECT event_id, user_id, event_time, event_type, arm, assigned_at,
  (epoch_us(event_time) - epoch_us(assigned_at)) / 86400000000.0 AS elapsed_days
FROM tagged WHERE epoch_us(event_time) - epoch_us(assigned_at) <= 7 * 86400000000"""

FUNNEL_BY_ARM_SQL = "WITH " + _PARTS + _EVENTS + f""",
pa AS (SELECT arm, count(*) AS assigned FROM part WHERE ab_test = 'checkout_redesign' GROUP BY 1),
st AS (SELECT * FROM (VALUES (1, 'product_view'), (2, 'add_to_cart'), (3, 'checkout_start'), (4, 'checkout_complete')) s(step_no, step)),
hit AS (SELECT arm, event_type, count(DISTINCT user_id) AS users FROM tagged GROUP BY 1, 2)
SELECT pa.arm, CAST(st.step_no AS INTEGER) AS step_no, st.step, CAST(coalesce(hit.users, 0) AS BIGINT) AS users, pa.assigned,
  {pct('coalesce(hit.users, 0)', 'pa.assigned')} AS pct
FROM pa CROSS JOIN st LEFT JOIN hit ON hit.arm = pa.arm AND hit.event_type = st.step"""

_METRICS = """,
lines AS (SELECT DISTINCT * FROM purchases
          WHERE order_date >= TIMESTAMP '2024-11-04 00:00:00' AND order_date < TIMESTAMP '2024-12-01 00:00:00'),
pl AS (SELECT user_id, count(*) AS n, sum(total_price) AS gross FROM lines GROUP BY 1),
m AS (SELECT p.user_id, p.arm, pl.n IS NOT NULL AS purchased, CAST(coalesce(pl.n, 0) AS BIGINT) AS order_rows,
        coalesce(pl.gross, 0.0) AS gross_value, coalesce(pl.gross, 0.0) * 0.05 AS revenue
      FROM part p LEFT JOIN pl ON pl.user_id = p.user_id WHERE p.ab_test = 'bonus_points')"""

EXPERIMENT_USER_METRICS_SQL = "WITH " + _PARTS + _METRICS + "\nSELECT * FROM m"

ARM_SCORECARD_SQL = "WITH " + _PARTS + _METRICS + """,
a AS (SELECT arm, count(*) AS users, count(*) FILTER (WHERE purchased) AS buyers,
        100.0 * count(*) FILTER (WHERE purchased) / count(*) AS conversion_pct, sum(revenue) / count(*) AS arpu,
        coalesce(sum(revenue) / NULLIF(count(*) FILTER (WHERE purchased), 0), 0.0) AS arppu,
        coalesce(sum(gross_value) / NULLIF(sum(order_rows), 0), 0.0) AS aov, sum(revenue) AS revenue
      FROM m GROUP BY 1),
c AS (SELECT conversion_pct AS ctrl FROM a WHERE arm = 'A')
SELECT a.*, a.conversion_pct - c.ctrl AS uplift_pts,
  CASE WHEN a.arm <> 'A' AND c.ctrl <> 0 THEN 100.0 * (a.conversion_pct / c.ctrl - 1) END AS uplift_rel_pct
FROM a LEFT JOIN c ON true"""

_RATIOS = {"conversion_pct": ("CASE WHEN purchased THEN 100.0 ELSE 0.0 END", "1.0"), "arpu": ("revenue", "1.0"),
           "arppu": ("revenue", "CASE WHEN purchased THEN 1.0 ELSE 0.0 END"), "aov": ("gross_value", "CAST(order_rows AS DOUBLE)")}
BONUS_EFFECT_INTERVALS_SQL = "WITH " + _PARTS + _METRICS + """,
l AS (""" + " UNION ALL ".join(f"SELECT '{name}' AS metric, arm, {x} AS x, {y} AS y FROM m" for name, (x, y) in _RATIOS.items()) + """),
r AS (SELECT metric, arm, sum(x) / NULLIF(sum(y), 0) AS r FROM l GROUP BY 1, 2),
e AS (SELECT l.metric, l.arm, any_value(r.r) AS r, var_samp(l.x - r.r * l.y) / (count(*) * pow(avg(l.y), 2)) AS v
      FROM l JOIN r ON r.metric = l.metric AND r.arm = l.arm GROUP BY 1, 2),
d AS (SELECT a.metric, a.r AS value_a, b.r AS value_b, b.r - a.r AS diff, sqrt(a.v + b.v) AS se FROM e a JOIN e b ON a.metric = b.metric AND a.arm = 'A' AND b.arm = 'B')
SELECT *, diff - 1.959964 * se AS low, diff + 1.959964 * se AS high, diff - 2.497705 * se AS low_all, diff + 2.497705 * se AS high_all FROM d"""
