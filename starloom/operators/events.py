"""The event fact and event-level key projections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import urls
from starloom.operators.staging import event_context_keys

CONVERSION_EVENTS = ("purchase", "generate_lead", "sign_up")

FACT_EVENT_COLUMNS = (
    "event_id", "event_name", "event_date_dt", "event_timestamp_utc", "user_pseudo_id",
    "ga_session_id", "user_key", "session_key", "date_key", "device_key", "geo_key", "traffic_key",
    "page_key", "page_location", "page_title", "page_referrer", "content_group", "is_conversion",
    "event_value_in_usd", "engagement_time_msec", "traffic_source", "traffic_medium",
    "traffic_campaign", "device_category", "device_os", "browser", "geo_country", "geo_region",
    "geo_city",
)


def with_keys(staged: DataFrame) -> DataFrame:
    """Staged events with the seven context keys (date key of the export date)."""
    return event_context_keys(staged).withColumn("page_key", urls.page_key(F.col("page_location")))


def fact_event(staged: DataFrame, conversions=CONVERSION_EVENTS) -> DataFrame:
    """One narrow row per event: context keys, page attributes, conversion flag
    and engagement time."""
    return with_keys(staged).select(
        "event_id", "event_name", "event_date_dt", "event_timestamp_utc", "user_pseudo_id",
        "ga_session_id", "user_key", "session_key", "date_key", "device_key", "geo_key",
        "traffic_key", "page_key", "page_location", "page_title", "page_referrer", "content_group",
        F.coalesce(F.col("event_name").isin(*conversions), F.lit(False)).alias("is_conversion"),
        "event_value_in_usd", "engagement_time_msec",
        F.col("traffic_source_source").alias("traffic_source"),
        F.col("traffic_source_medium").alias("traffic_medium"),
        "traffic_campaign", "device_category",
        F.col("device_operating_system").alias("device_os"),
        F.col("device_web_browser").alias("browser"),
        "geo_country", "geo_region", "geo_city",
    )


def lookback_filter(df: DataFrame, as_of: dt.date, days: int, date_col: str = "event_date_dt") -> DataFrame:
    """Rows dated on or after ``as_of - days``; later rows are kept too.

    On a date-partitioned table this is a partition filter.
    """
    return df.where(F.col(date_col) >= F.date_sub(F.lit(as_of), int(days)))


def exclude_events(staged: DataFrame, names) -> DataFrame:
    """Drops events whose name is listed (exact match); NULL names are kept."""
    name = F.col("event_name")
    return staged.where(name.isNull() | ~name.isin(*names))
