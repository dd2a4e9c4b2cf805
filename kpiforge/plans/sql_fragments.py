"""Shared DuckDB SQL fragments for the reference queries: text cleanup, JSON fields and cleaned tables.

These restate the cleaning rules independently of the Spark code so the
reference queries built from them can check the Spark jobs.
"""

from __future__ import annotations


def trim(x: str) -> str:
    """Strip white space at both ends."""
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def title(x: str) -> str:
    """Upper-case the first letter of every letter run, lower-case the rest."""
    return (f"array_to_string(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)', 1), "
            f"lambda w: upper(w[1]) || lower(w[2:])), '')")


def json_field(payload: str, key: str) -> str:
    """Top-level JSON value as text; NULL when the payload is not valid JSON."""
    return f"CASE WHEN json_valid({payload}) THEN json_extract_string({payload}, '$.{key}') END"


def round2(x: str) -> str:
    """Round half away from zero at 2 places, on the decimal form of the double."""
    return f"CAST(round(CAST({x} AS DECIMAL(38,10)), 2) AS DOUBLE)"


def pct(num: str, den: str) -> str:
    return round2(f"100.0 * ({num}) / NULLIF({den}, 0)")


def year_range(col: str, year: int = 2024) -> str:
    return f"{col} >= TIMESTAMP '{year}-01-01 00:00:00' AND {col} < TIMESTAMP '{year + 1}-01-01 00:00:00'"


USERS_CLEAN = f"""
SELECT user_id, registration_date,
  {trim(json_field('user_params', 'age'))} AS age,
  lower({trim(json_field('user_params', 'gender'))}) AS gender,
  {title(trim(json_field('user_params', 'region')))} AS region,
  lower({trim(json_field('user_params', 'acq_channel'))}) AS acq_channel,
  lower({trim(json_field('user_params', 'buyer_segment'))}) AS buyer_segment,
  CAST(date_trunc('week', registration_date) AS DATE) AS cohort_week,
  CAST(date_trunc('month', registration_date) AS DATE) AS cohort_month
FROM app_users"""

EVENTS_CLEAN = f"""
SELECT d.event_id, d.user_id, d.event_time, d.event_type,
  lower({trim(json_field('d.event_params', 'os'))}) AS os,
  lower({trim(json_field('d.event_params', 'device'))}) AS device,
  d.product_id, c.product_name,
  CAST(date_trunc('week', d.event_time) AS DATE) AS event_week,
  CAST(date_trunc('month', d.event_time) AS DATE) AS event_month
FROM (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, event_time, event_type, product_id
                                 ORDER BY event_id) AS rn
    FROM app_events WHERE {year_range('event_time')} AND user_id <> 777) WHERE rn = 1) d
LEFT JOIN catalog c ON c.product_id = d.product_id"""

PURCHASES_CLEAN = f"""
SELECT p.order_id, p.user_id, p.order_date, p.product_id, c.product_name,
  lower({trim('c.category_name')}) AS category_name, p.quantity, p.unit_price, p.total_price,
  CAST(date_trunc('week', p.order_date) AS DATE) AS order_week,
  CAST(date_trunc('month', p.order_date) AS DATE) AS order_month
FROM (SELECT DISTINCT * FROM purchases WHERE {year_range('order_date')}) p
LEFT JOIN catalog c ON c.product_id = p.product_id"""

REVIEWS_CLEAN = f"""
SELECT review_id, order_id, CAST({trim('review_score')} AS INTEGER) AS review_score,
  review_creation_date, review_answer_timestamp
FROM shop_reviews WHERE regexp_full_match(coalesce({trim('review_score')}, ''), '[1-5]')"""


def with_clean(body: str) -> str:
    """Prefix a query with the cleaned app tables as CTEs ``u``, ``ev`` and ``pu``."""
    return f"WITH u AS ({USERS_CLEAN}),\nev AS ({EVENTS_CLEAN}),\npu AS ({PURCHASES_CLEAN})\n{body}"
