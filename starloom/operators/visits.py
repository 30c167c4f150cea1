"""Visits told from event times alone, for events with or without a session id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.config import materialize

#: A longer pause between two events of a client starts a new visit.
PAUSE = "INTERVAL 30 MINUTES"


def sessions_by_inactivity(staged: DataFrame) -> DataFrame:
    """One row per visit: its number among the client's visits, first and last
    event, events, page views, events without a session id, and exported session ids.

    Events are first put together by hour, so that a client with very many of
    them is spread over tasks; a client's hours are then joined to visits.
    Events without a client are left out.
    """
    hours = Window.partitionBy("user_pseudo_id", "hour").orderBy("event_timestamp_utc")
    time = F.col("event_timestamp_utc")
    events = staged.where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id", "event_timestamp_utc", "event_name", "ga_session_id", F.date_trunc("hour", time).alias("hour"))
    paused = time > F.lag(time).over(hours) + F.expr(PAUSE)
    # Equal times are peers of one range, so their order doesn't matter.
    parts = materialize(
        events.withColumn("paused", F.coalesce(paused, F.lit(False)).cast("int"))
        .withColumn("part", F.sum("paused").over(hours))
        .groupBy("user_pseudo_id", "hour", "part", "ga_session_id").agg(
            F.min(time).alias("first"), F.max(time).alias("last"), F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_name") == "page_view").alias("pageviews")))

    by_time = Window.partitionBy("user_pseudo_id").orderBy("first")
    place = ["user_pseudo_id", "hour", "part"]
    starts = F.coalesce(F.col("first") > F.lag("last").over(by_time) + F.expr(PAUSE), F.lit(True))
    numbered = (
        parts.groupBy(*place).agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("starts", starts.cast("int"))
        .select(*place, F.sum("starts").over(by_time).alias("session_number")))
    return parts.join(numbered, place).groupBy("user_pseudo_id", "session_number").agg(
        F.min("first").alias("session_start_ts"), F.max("last").alias("session_end_ts"),
        F.sum("events").alias("events"), F.sum("pageviews").alias("pageviews"),
        F.coalesce(F.sum(F.when(F.col("ga_session_id").isNull(), F.col("events"))), F.lit(0)).alias("events_without_id"),
        F.count_distinct("ga_session_id").alias("exported_sessions"))
