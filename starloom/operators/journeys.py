"""What customers do across events, sessions and orders: the purchase funnel,
channels of sessions, credit for orders, and cohorts of clients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import labels, params
from starloom.functions.keys import lower_trim_blank
from starloom.operators.events import CONVERSION_EVENTS
from starloom.operators.sessions import SESSION_KEYS, session_aggregates

FUNNEL_STEPS = ("view_item", "add_to_cart", "begin_checkout", "purchase")
TRAFFIC_PARAMS = ("source", "medium", "campaign", "term")


# ---------------------------------------------------------------- purchase funnel


def _advance(steps: Column) -> Column:
    """The step reached from each starting step after the events ``steps``, in order."""
    start = F.array(*(F.lit(step) for step in range(len(FUNNEL_STEPS) + 1)))
    return F.aggregate(steps, start, lambda reached, step: F.transform(
        reached, lambda before: F.when(step == before + 1, step).otherwise(before)))


def purchase_funnel(staged: DataFrame) -> DataFrame:
    """Sessions per start date and device category that viewed a product, then
    added one to the cart, then began the checkout, then bought.

    Each hour of a session is first reduced to what it does to the step reached
    so far; a session is the chain of its hours.  So a session of very many events
    is spread over tasks.  Equal times count as in order.
    """
    step = F.array_position(F.array(*map(F.lit, FUNNEL_STEPS)), F.col("event_name")).cast("int")
    first = F.struct("event_timestamp_utc", "event_id")
    hours = staged.where(F.col("ga_session_id").isNotNull()).groupBy(
        *SESSION_KEYS, F.date_trunc("hour", "event_timestamp_utc").alias("hour")).agg(
        F.min(first).alias("first"), F.min_by(F.struct("device_category"), first).alias("device"),
        F.collect_set(F.when(step > 0, F.struct("event_timestamp_utc", step.alias("step")))).alias("steps"))
    hours = hours.withColumn("moves", _advance(F.sort_array("steps")["step"]))
    chain = F.sort_array(F.collect_list(F.struct("hour", "moves")))["moves"]
    sessions = hours.groupBy(*SESSION_KEYS).agg(
        F.to_date(F.min("first")["event_timestamp_utc"]).alias("session_start_date"),
        F.min_by("device", "first")["device_category"].alias("device_category"),
        F.aggregate(chain, F.lit(0), lambda reached, moves: F.get(moves, reached)).alias("reached"))
    return sessions.groupBy("session_start_date", "device_category").agg(
        F.count("*").alias("sessions"),
        *(F.count_if(F.col("reached") >= place).alias(name)
          for place, name in enumerate(("viewed", "added", "checked_out", "purchased"), start=1)))


# ---------------------------------------------------------------- channels and credit


def _channel(source: Column, medium: Column, campaign: Column, term: Column) -> Column:
    return labels.channel_grouping(*(lower_trim_blank(value) for value in (source, medium, campaign, term)))


def own_traffic() -> Column:
    """The traffic that an event itself names in its parameters; NULL if none."""
    named = [params.param_str("event_params", name).alias(name) for name in TRAFFIC_PARAMS]
    return F.when(F.coalesce(*named).isNotNull(), F.struct(*named))


def session_traffic(staged: DataFrame, conversions=CONVERSION_EVENTS) -> DataFrame:
    """Per session its start, conversions and revenue, the channel by which its
    client first came, and the channel and campaign of its own traffic.

    A session's own traffic is that of its earliest event that names any (column
    ``own``, see :func:`own_traffic`); none is direct traffic.
    """
    named = F.col("own").isNotNull()
    rolled = staged.where(F.col("ga_session_id").isNotNull()).groupBy(*SESSION_KEYS).agg(
        *session_aggregates(conversions),
        F.min_by("own", F.when(named, F.struct("event_timestamp_utc", "event_id"))).alias("_own"))
    nothing = F.lit("")
    return rolled.select(
        *SESSION_KEYS, "session_start_ts", "conversions", "revenue",
        _channel(F.col("_first.traffic_source"), F.col("_first.traffic_medium"), nothing, nothing).alias("first_channel"),
        _channel(*(F.col(f"_own.{name}") for name in TRAFFIC_PARAMS)).alias("session_channel"),
        lower_trim_blank(F.col("_own.campaign")).alias("campaign"))


def session_channel_attribution(traffic: DataFrame) -> DataFrame:
    """Sessions, conversions and revenue by the client's first channel and the session's own."""
    return traffic.groupBy("first_channel", "session_channel").agg(
        F.count("*").alias("sessions"), F.sum("conversions").alias("conversions"), F.sum("revenue").alias("revenue"))


def campaign_order_attribution(traffic: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue of orders credited to the channels and campaigns of the sessions
    before them: all to the first, all to the last that was not direct, or
    equal shares.

    Sessions and orders of a client are put in one sequence, and running counts
    and sums along it replace the pairs of each order with its sessions.  An order
    without a session before it is credited to Unassigned without a campaign.
    """
    touch = F.struct(F.col("session_channel").alias("channel"), "campaign")
    visits = traffic.where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id", F.col("session_start_ts").alias("at"), F.lit(False).alias("is_order"),
        F.col("ga_session_id").alias("place"), touch.alias("touch"), F.lit(None).cast("double").alias("revenue"))
    bought = orders.select(
        "user_pseudo_id", F.col("order_ts").alias("at"), F.lit(True).alias("is_order"), F.lit(None).cast("long").alias("place"),
        F.lit(None).cast(visits.schema["touch"].dataType).alias("touch"), "revenue")
    known = bought.where(F.col("user_pseudo_id").isNotNull())
    so_far = Window.partitionBy("user_pseudo_id").orderBy("at", "is_order", "place")
    sequence = visits.unionByName(known).select(
        "*", F.count("touch").over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias("visits"),
        F.first("touch", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias("first"),
        F.coalesce(
            F.last(F.when(F.col("touch.channel") != "Direct", F.col("touch")), ignorenulls=True).over(
                so_far.rowsBetween(Window.unboundedPreceding, 0)),
            F.last("touch", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0))).alias("last"))
    later = Window.partitionBy("user_pseudo_id").orderBy(F.desc("at"), F.desc("is_order"), F.desc("place")).rowsBetween(
        Window.unboundedPreceding, 0)
    shared = sequence.select(
        "*", F.count_if("is_order").over(later).alias("orders_after"),
        F.sum(F.when(F.col("is_order") & (F.col("visits") > 0), F.col("revenue") / F.col("visits"))).over(later).alias("share"))
    unknown = F.struct(F.lit("Unassigned").alias("channel"), F.lit("").alias("campaign"))

    def credit(touch: Column, orders: Column | int = 0, **revenue: Column) -> Column:
        names = ("first_touch_revenue", "last_touch_revenue", "linear_revenue")
        return F.struct(touch.alias("touch"), F.lit(orders).cast("long").alias("orders"),
                        *(F.coalesce(revenue.get(name, F.lit(0.0)), F.lit(0.0)).alias(name) for name in names))

    revenue, lone = F.col("revenue"), F.col("visits") == 0
    credits = shared.where(F.col("is_order") | (F.col("orders_after") > 0)).select(F.explode(
        F.when(~F.col("is_order"), F.array(credit(F.col("touch"), linear_revenue=F.col("share"))))
        .otherwise(F.array(
            credit(F.coalesce("first", unknown), first_touch_revenue=revenue),
            credit(F.coalesce("last", unknown), 1, last_touch_revenue=revenue, linear_revenue=F.when(lone, revenue))))).alias("credit"))
    nobody = bought.where(F.col("user_pseudo_id").isNull()).select(
        credit(unknown, 1, first_touch_revenue=revenue, last_touch_revenue=revenue, linear_revenue=revenue).alias("credit"))
    return credits.unionByName(nobody).groupBy("credit.touch").agg(
        F.sum("credit.orders").alias("last_touch_orders"),
        *(F.sum(f"credit.{name}").alias(name) for name in ("first_touch_revenue", "last_touch_revenue", "linear_revenue")),
    ).select("touch.channel", "touch.campaign", "last_touch_orders", "first_touch_revenue", "last_touch_revenue", "linear_revenue")


# ---------------------------------------------------------------- cohorts


def _monday(date: Column) -> Column:
    return F.to_date(F.date_trunc("week", date))


def acquisition_cohorts(staged: DataFrame, orders: DataFrame) -> DataFrame:
    """Clients by the week they were first seen in: how many are active in each
    later week, and what they order in it."""
    active = staged.where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id", _monday(F.to_date("event_timestamp_utc")).alias("week")).distinct()
    first_weeks = active.groupBy("user_pseudo_id").agg(F.min("week").alias("cohort_week"))
    sizes = first_weeks.groupBy("cohort_week").agg(F.count("*").alias("cohort_clients"))
    bought = orders.groupBy("user_pseudo_id", _monday(F.col("order_date")).alias("week")).agg(
        F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    weeks = active.join(first_weeks, "user_pseudo_id").join(bought, ["user_pseudo_id", "week"], "left").groupBy(
        "cohort_week", "week").agg(
        F.count("*").alias("active_clients"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    return weeks.join(sizes, "cohort_week").select(
        "cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("long").alias("weeks_since"), "cohort_clients",
        "active_clients", (F.col("active_clients") / F.col("cohort_clients")).alias("retention"), "orders", "revenue")
