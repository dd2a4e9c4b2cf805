"""Declared schemas of the raw product-analytics tables and a reader for them.

Declaring the schema keeps types stable across files and lets Spark skip
schema inference; Parquet still prunes columns and pushes filters into the
scan because every job selects and filters lazily after ``read_table``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _D, _S, _I = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType()
_TS, _DT = T.TimestampNTZType(), T.DateType()
_MONEY = T.DecimalType(18, 2)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The thirteen funding instrument columns of the funding register, in file order.
FUNDING_TYPES = [
    "seed", "venture", "equity_crowdfunding", "undisclosed", "convertible_note", "debt_financing",
    "angel", "grant", "private_equity", "post_ipo_equity", "post_ipo_debt", "secondary_market",
    "product_crowdfunding",
]

SCHEMAS: dict[str, T.StructType] = {
    "app_users": _struct(("user_id", _L), ("registration_date", _TS), ("user_params", _S)),
    "app_events": _struct(("event_id", _L), ("user_id", _L), ("event_time", _TS), ("received_at", _TS),
                          ("event_type", _S), ("product_id", _L), ("event_params", _S)),
    "purchases": _struct(("order_id", _L), ("user_id", _L), ("order_date", _TS), ("product_id", _L),
                         ("quantity", _L), ("unit_price", _D), ("total_price", _D)),
    "catalog": _struct(("product_id", _L), ("product_name", _S), ("category_name", _S)),
    "channel_budgets": _struct(("row_index", _L), ("acq_channel", _S), ("spend_month", _DT), ("budget", _D)),
    "test_assignments": _struct(("user_id", _L), ("ab_test", _S), ("arm", _S), ("device", _S),
                                ("assigned_at", _TS)),
    "shop_orders": _struct(("order_id", _S), ("customer_id", _S), ("customer_state", _S), ("order_status", _S),
                           ("order_purchase_timestamp", _S), ("order_delivered_customer_date", _S),
                           ("order_estimated_delivery_date", _S)),
    "shop_lines": _struct(("order_id", _S), ("order_item_id", _I), ("seller_id", _S), ("seller_state", _S),
                          ("price", _MONEY), ("freight_value", _MONEY)),
    "shop_reviews": _struct(("review_id", _S), ("order_id", _S), ("review_score", _S),
                            ("review_creation_date", _S), ("review_answer_timestamp", _S)),
    "flat_ads": _struct(("id", _L), ("first_day_exposition", _DT), ("days_exposition", _D), ("last_price", _D),
                        ("city", _S), ("settlement_type", _S), ("total_area", _D), ("rooms", _I), ("balcony", _I),
                        ("ceiling_height", _D), ("kitchen_area", _D), ("floor", _I), ("floors_total", _I),
                        ("is_apartment", _I), ("open_plan", _I), ("parks_nearby", _I), ("ponds_nearby", _I)),
    "book_usage": _struct(("puid", _L), ("main_content_id", _S), ("main_content_name", _S),
                          ("main_content_type", _S), ("main_author_name", _S),
                          ("published_topic_title_list", T.ArrayType(_S, True)), ("usage_geo_id", _L),
                          ("usage_geo_id_name", _S), ("msk_business_dt_str", _S), ("hours", _D)),
    "startup_rounds": _struct(("name", _S), ("homepage_url", _S), ("category_list", _S), ("market", _S),
                              ("funding_total_usd", _S), ("status", _S), ("country_code", _S), ("state_code", _S),
                              ("region", _S), ("city", _S), ("funding_rounds", _D), ("participants", _D),
                              ("founded_at", _S), ("founded_month", _S), ("founded_quarter", _S),
                              ("founded_year", _D), ("first_funding_at", _S), ("mid_funding_at", _S),
                              ("last_funding_at", _S), *[(name, _D) for name in FUNDING_TYPES]),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a dataset folder (one Parquet file or folder per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema (other Parquet tables are read as stored)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
