"""Reporting marts over the star schema.

Marts aggregate facts; where a mart needs a dimension attribute that is a
pure function of values already on the fact (a channel group of the session's
traffic values, a landing page's path), it is computed after a first
aggregation instead of joining the dimension row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.config import materialize
from starloom.functions import urls
from starloom.functions.keys import lower_trim_blank
from starloom.operators.dimensions import classify_channels, url_components


def daily_session_summary(sessions: DataFrame) -> DataFrame:
    """Sessions, engaged sessions and session revenue per start date."""
    return sessions.groupBy("session_start_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.coalesce("engaged_session_flag", F.lit(False))).alias("engaged_sessions"),
        F.sum("revenue").alias("revenue"),
    )


def channel_daily_performance(sessions: DataFrame) -> DataFrame:
    """Per day and channel group: sessions, engaged sessions, conversions,
    transactions and revenue.

    Sessions are first rolled up per (day, traffic fingerprint), then each
    fingerprint is classified once and the rows re-aggregated per channel.
    """
    grain = ("source", "medium", "campaign", "content", "term")
    per_fingerprint = sessions.groupBy(
        "session_start_date",
        lower_trim_blank("traffic_source").alias("source"),
        lower_trim_blank("traffic_medium").alias("medium"),
        lower_trim_blank("traffic_campaign").alias("campaign"),
        lower_trim_blank("traffic_content").alias("content"),
        lower_trim_blank("traffic_term").alias("term"),
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.coalesce("engaged_session_flag", F.lit(False))).alias("engaged_sessions"),
        F.sum("conversions").alias("conversions"),
        F.sum("transactions").alias("transactions"),
        F.sum("revenue").alias("revenue"),
    )
    classified = classify_channels(per_fingerprint).drop(*grain)
    return classified.groupBy("session_start_date", "channel_grouping").agg(
        *[F.sum(c).alias(c) for c in ("sessions", "engaged_sessions", "conversions", "transactions")],
        F.sum("revenue").alias("revenue"),
    )


def landing_page_performance(sessions: DataFrame) -> DataFrame:
    """Per canonical landing page: sessions, engaged and other sessions,
    conversions and revenue; the path is derived once per page."""
    rolled = sessions.where(F.col("landing_page_key").isNotNull()).groupBy("landing_page_key").agg(
        F.max("lp_location").alias("_url"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.coalesce("engaged_session_flag", F.lit(False))).alias("engaged_sessions"),
        F.sum("conversions").alias("conversions"),
        F.sum("revenue").alias("revenue"),
    )
    return rolled.select(
        "landing_page_key",
        urls.url_path(F.col("_url")).alias("page_path"),
        "sessions", "engaged_sessions",
        (F.col("sessions") - F.col("engaged_sessions")).alias("other_sessions"),
        "conversions", "revenue",
    )


def product_daily_performance(items: DataFrame) -> DataFrame:
    """Per day and product id: list views, cart additions, purchased and
    refunded quantity and purchase revenue (resends counted again)."""
    name = F.col("event_name")
    qty = F.col("item_quantity")

    def total(cond, value):
        return F.coalesce(F.sum(F.when(cond, value)), F.lit(0))

    return items.groupBy("event_date_dt", "product_item_id").agg(
        F.count_if(name == "view_item").alias("item_views"),
        total(name == "add_to_cart", qty).cast("long").alias("cart_adds"),
        total(name == "purchase", qty).cast("long").alias("purchased_quantity"),
        F.coalesce(F.sum(F.when(name == "purchase", F.col("item_revenue"))), F.lit(0.0))
        .alias("purchase_revenue"),
        total(name == "refund", qty).cast("long").alias("refunded_quantity"),
    )


def customer_value_summary(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Per signed-in customer id: linked clients, their orders and net revenue.

    Orders are first rolled up per client, so the join is client to client.
    """
    per_client = orders.groupBy("user_pseudo_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("net_revenue").alias("_net")
    )
    linked = users.where(F.col("user_id").isNotNull()).select("user_id", "user_pseudo_id")
    return linked.join(per_client, "user_pseudo_id", "left").groupBy("user_id").agg(
        F.countDistinct("user_pseudo_id").alias("clients"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.sum("_net"), F.lit(0.0)).alias("net_revenue"),
    )


def order_refund_daily(orders: DataFrame) -> DataFrame:
    """Per order date: orders, refunded orders, gross and net revenue and
    orders whose lines do not add up."""
    return orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("has_refund_flag").alias("refunded_orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("net_revenue").alias("net_revenue"),
        F.count_if("revenue_mismatch_flag").alias("mismatched_orders"),
    )


def daily_active_users_approx(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct clients per event date (HyperLogLog++, relative
    standard deviation ``rsd``); the set of dates is exact."""
    return staged.groupBy("event_date_dt").agg(
        F.approx_count_distinct("user_pseudo_id", rsd).alias("users")
    )


def daily_event_anomalies(staged: DataFrame, days: int = 7) -> DataFrame:
    """Events per name and date, days without any included, against the mean of
    the ``days`` dates before; an anomaly differs by over three deviations.

    Counts are compared as whole numbers, so equal days leave no rounding.
    """
    counts = materialize(staged.where(F.col("event_date_dt").isNotNull()).groupBy("event_name", "event_date_dt").agg(
        F.count("*").alias("events")))
    span = counts.agg(F.min("event_date_dt").alias("first"), F.max("event_date_dt").alias("last")).first()
    dates = F.explode(F.sequence(F.lit(span["first"]), F.lit(span["last"]))) if span["first"] else F.lit(None).cast("date")
    grid = counts.select("event_name").distinct().select("event_name", dates.alias("event_date_dt")).join(
        counts, ["event_name", "event_date_dt"], "left").fillna(0, ["events"])
    before = Window.partitionBy("event_name").orderBy("event_date_dt").rowsBetween(-days, -1)
    full = F.count("events").over(before) == days
    total, squares = F.sum("events").over(before), F.sum(F.col("events") * F.col("events")).over(before)
    known = grid.select(
        "*", F.when(full, total).alias("total"), F.when(full, days * squares - total * total).alias("spread"))
    off = days * F.col("events") - F.col("total")
    return known.select(
        "event_date_dt", "event_name", "events", (F.col("total") / days).alias("expected_events"),
        (F.sqrt("spread") / days).alias("deviation"), (off * off > 9 * F.col("spread")).alias("is_anomaly"))


def pageview_exit_pages(views: DataFrame) -> DataFrame:
    """Page views, exits and the exact median time on page per page and day.

    Times are counted per whole second first, and the median is found along
    the running counts, so no page's times are gathered in one place.
    """
    grain = ("event_date_dt", "page_key")
    pages = views.where(F.col("page_key").isNotNull())
    rolled = pages.groupBy(*grain).agg(
        F.max("page_location").alias("url"), F.count("*").alias("pageviews"), F.count_if("is_exit").alias("exits"))
    times = pages.where(F.col("time_on_page_sec").isNotNull()).groupBy(*grain, "time_on_page_sec").agg(F.count("*").alias("n"))
    so_far = Window.partitionBy(*grain).orderBy("time_on_page_sec")
    ranked = times.select("*", F.sum("n").over(so_far).alias("end"), F.sum("n").over(Window.partitionBy(*grain)).alias("all"))
    low, high = F.floor((F.col("all") + 1) / 2), F.floor(F.col("all") / 2) + 1
    holds = lambda place: (F.col("end") >= place) & (F.col("end") - F.col("n") < place)
    medians = ranked.groupBy(*grain).agg(
        ((F.max(F.when(holds(low), F.col("time_on_page_sec"))) + F.max(F.when(holds(high), F.col("time_on_page_sec")))) / 2)
        .alias("median_time_on_page_sec"))
    return url_components(rolled).join(medians, list(grain), "left").select(
        *grain, "page_domain", F.col("path").alias("page_path"), "pageviews", "exits",
        (F.col("exits") / F.col("pageviews")).alias("exit_rate"), "median_time_on_page_sec")


def parameter_catalog(staged: DataFrame) -> DataFrame:
    """Which parameters and user properties each event carries: how many events
    hold the key, hold it more than once, or hold a value in each slot, and when.

    Null list entries are ignored; a null key is a key of its own.
    """
    def keys_of(source: str) -> Column:
        whole = F.coalesce(F.col(source), F.array().cast(staged.schema[source].dataType))
        entries = F.filter(whole, lambda entry: entry.isNotNull())
        return F.transform(
            F.array_distinct(F.transform(entries, lambda entry: entry["key"])),
            lambda key: F.struct(
                F.lit(source).alias("source"), key.alias("param_key"),
                F.transform(F.filter(entries, lambda entry: entry["key"].eqNullSafe(key)), lambda entry: entry["value"]).alias("values")))

    def filled(slot: str) -> Column:
        return F.count_if(F.exists("values", lambda value: value[f"{slot}_value"].isNotNull()))

    # One more row per event counts all events of the name in the same pass.
    whole_event = F.transform(F.array(F.lit("event")), lambda source: F.struct(
        source.alias("source"), F.lit(None).cast("string").alias("param_key"),
        F.array().cast("array<struct<string_value:string,int_value:long,float_value:double,double_value:double>>").alias("values")))
    held = staged.select("event_name", "event_date_dt", F.inline(
        F.concat(whole_event, keys_of("event_params"), keys_of("user_properties"))))
    counted = held.groupBy("source", "event_name", "param_key").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.size("values") > 1).alias("repeated_events"),
        *(filled(slot).alias(f"{slot}_events") for slot in ("string", "int", "float", "double")),
        F.min("event_date_dt").alias("first_date"), F.max("event_date_dt").alias("last_date"))
    total = F.max(F.when(F.col("source") == "event", F.col("events"))).over(Window.partitionBy("event_name"))
    return counted.withColumn("share", F.col("events") / total).where("source != 'event'").select(
        "source", "event_name", "param_key", "events", "share", "repeated_events",
        "string_events", "int_events", "float_events", "double_events", "first_date", "last_date")
