"""Lookups in key/value parameter bags.

A bag is ``ARRAY<STRUCT<key, value STRUCT<string_value, int_value,
float_value, double_value>>>``. Keys may repeat, so bags are never turned
into maps; a lookup finds the first position of the key in the bag's key
list (computed once per row) inside the scan's projection, with no explode
and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

def _bag(bag: Column | str) -> Column:
    return F.col(bag) if isinstance(bag, str) else bag


def bag_keys(bag: Column | str) -> Column:
    """The keys of a bag, in order. Shared by every lookup in a projection, so
    the lambda runs once per row and each lookup is a generated-code scan."""
    return F.transform(_bag(bag), lambda p: p["key"])


def first_entry(bag: Column | str, key: str, keys: Column | None = None) -> Column:
    """The first entry whose key equals ``key`` exactly; NULL if none.

    ``keys`` is the bag's key list when a projection has already computed it.
    """
    position = F.array_position(keys if keys is not None else bag_keys(bag), F.lit(key))
    return F.get(_bag(bag), (position - 1).cast("int"))


def with_entries(df, bag: str, keys_wanted, prefix: str = "_p_"):
    """Adds one column per wanted key holding that key's first entry.

    The key list is computed once per row and each entry once, in separate
    projections, so the text and integer forms built on an entry reuse it
    instead of searching the bag again.
    """
    listed = df.withColumn(f"{prefix}keys", bag_keys(bag))
    return listed.select(
        "*", *[first_entry(bag, k, F.col(f"{prefix}keys")).alias(f"{prefix}{k}") for k in keys_wanted]
    ).drop(f"{prefix}keys")


def double_text(d: Column) -> Column:
    """A double as text: whole values without a fraction (``100``), others as
    their shortest round-trip decimal (``6999.5``)."""
    whole = (d == F.floor(d)) & (F.abs(d) < F.lit(1e18))
    return F.when(d.isNull(), F.lit(None).cast("string")).when(
        whole, d.cast("long").cast("string")
    ).otherwise(d.cast("string"))


def round_to_long(d: Column) -> Column:
    """Round half away from zero and convert to a long; NULL when out of range."""
    return F.round(d).try_cast("long")


def string_form(value: Column, with_float: bool = False) -> Column:
    """Text of a value struct: string slot, else int, else double (else float)."""
    parts = [value["string_value"], value["int_value"].cast("string"), double_text(value["double_value"])]
    if with_float:
        parts.append(double_text(value["float_value"]))
    return F.coalesce(*parts)


def int_form(value: Column) -> Column:
    """Integer of a value struct: int slot, else the double slot rounded."""
    return F.coalesce(value["int_value"], round_to_long(value["double_value"]))


def param_str(bag: Column | str, key: str) -> Column:
    """String form of the first entry with ``key`` (float slot ignored)."""
    return string_form(first_entry(bag, key)["value"])


def param_int(bag: Column | str, key: str) -> Column:
    """Integer form of the first entry with ``key``; string values give NULL."""
    return int_form(first_entry(bag, key)["value"])


def param_slot(bag: Column | str, key: str, slot: str) -> Column:
    """One slot of the first entry with ``key``, no fallback."""
    return first_entry(bag, key)["value"][f"{slot}_value"]


def filled_slots(bag: Column | str) -> Column:
    """The bag with every value replaced by an empty text or a zero, for jobs that
    only ask which keys and slots are filled."""
    blank = {"string_value": F.lit(""), "int_value": F.lit(0).cast("long"), "float_value": F.lit(0.0), "double_value": F.lit(0.0)}
    return F.transform(_bag(bag), lambda p: F.when(p.isNotNull(), F.struct(p["key"].alias("key"), F.struct(*(
        F.when(p["value"][slot].isNotNull(), empty).alias(slot) for slot, empty in blank.items())).alias("value"))))


def _pivot_value(bag: Column, key: str, slot: str) -> Column:
    """Any non-NULL value of ``key`` in the chosen slot (``auto`` falls back
    across string, int, double and float)."""
    if slot == "auto":
        def pick(p):
            return string_form(p["value"], with_float=True)
    else:
        def pick(p):
            return p["value"][f"{slot}_value"]
    values = F.transform(F.filter(bag, lambda p: p["key"] == F.lit(key)), pick)
    return F.get(F.filter(values, lambda v: v.isNotNull()), 0)


def pivot_columns(bag: Column | str, specs: Iterable[Sequence[str]], default_slot: str = "auto") -> list[Column]:
    """Columns for a caller's pivot spec.

    Each spec is ``(key,)``, ``(key, slot)`` or ``(key, slot, alias)``; slot is
    ``auto``, ``string``, ``int``, ``double``, ``float`` or any slot prefix.
    """
    cols = []
    for spec in specs:
        key = spec[0]
        slot = spec[1] if len(spec) > 1 and spec[1] else default_slot
        alias = spec[2] if len(spec) > 2 and spec[2] else key
        cols.append(_pivot_value(_bag(bag), key, slot).alias(alias))
    return cols


# The default event-parameter pivot: (key, slot, column name).
DEFAULT_EVENT_PARAMS: tuple[tuple[str, str, str], ...] = (
    ("ga_session_id", "int", "ga_session_id"),
    ("ga_session_number", "int", "ga_session_number"),
    ("engaged_session_event", "int", "engaged_session_event"),
    ("engagement_time_msec", "int", "engagement_time_msec"),
    ("percent_scrolled", "int", "percent_scrolled"),
    ("search_results", "int", "search_results"),
    ("video_current_time", "int", "video_current_time"),
    ("video_duration", "int", "video_duration"),
    ("video_percent", "int", "video_percent"),
    ("debug_mode", "int", "debug_mode"),
    ("entrances", "int", "entrances"),
    ("value", "double", "param_value"),
    ("page_location", "string", "page_location"),
    ("page_referrer", "string", "page_referrer"),
    ("page_title", "string", "page_title"),
    ("session_engaged", "string", "session_engaged"),
    ("currency", "string", "param_currency"),
    ("transaction_id", "string", "param_transaction_id"),
    ("affiliation", "string", "param_affiliation"),
    ("coupon", "string", "param_coupon"),
    ("payment_type", "string", "param_payment_type"),
    ("content_type", "string", "content_type"),
    ("content_id", "string", "content_id"),
    ("content_group", "string", "content_group"),
    ("source", "string", "param_source"),
    ("medium", "string", "param_medium"),
    ("campaign", "string", "param_campaign"),
    ("term", "string", "param_term"),
    ("content", "string", "param_content"),
    ("gclid", "string", "gclid"),
    ("dclid", "string", "dclid"),
    ("srsltid", "string", "srsltid"),
    ("search_term", "string", "search_term"),
    ("video_provider", "string", "video_provider"),
    ("video_title", "string", "video_title"),
    ("video_url", "string", "video_url"),
    ("visible", "string", "visible"),
    ("file_extension", "string", "file_extension"),
    ("file_name", "string", "file_name"),
    ("link_classes", "string", "link_classes"),
    ("link_domain", "string", "link_domain"),
    ("link_id", "string", "link_id"),
    ("link_text", "string", "link_text"),
    ("link_url", "string", "link_url"),
    ("outbound", "string", "outbound"),
    ("debug_target", "string", "debug_target"),
    ("method", "string", "method"),
    ("ignore_referrer", "string", "ignore_referrer"),
    ("campaign_content", "string", "campaign_content"),
    ("campaign_id", "string", "campaign_id"),
    ("campaign_source", "string", "campaign_source"),
    ("campaign_medium", "string", "campaign_medium"),
    ("campaign_name", "string", "campaign_name"),
    ("campaign_term", "string", "campaign_term"),
)

# The default user-property pivot: (key, slot, column name).
DEFAULT_USER_PROPERTIES: tuple[tuple[str, str, str], ...] = (
    ("customer_lifetime_value", "double", "customer_lifetime_value"),
    ("total_purchases", "int", "total_purchases"),
    ("user_id", "string", "user_id"),
    ("user_type", "string", "user_type"),
    ("user_status", "string", "user_status"),
    ("subscription_status", "string", "subscription_status"),
    ("subscription_type", "string", "subscription_type"),
    ("loyalty_status", "string", "loyalty_status"),
    ("first_purchase_date", "string", "first_purchase_date"),
    ("last_purchase_date", "string", "last_purchase_date"),
    ("user_segment", "string", "user_segment"),
    ("user_cohort", "string", "user_cohort"),
    ("preferred_language", "string", "preferred_language"),
    ("account_creation_method", "string", "account_creation_method"),
    ("email_subscribe_status", "string", "email_subscribe_status"),
    ("push_subscribe_status", "string", "push_subscribe_status"),
)
