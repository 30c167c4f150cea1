"""Staging: flatten, type and deduplicate raw events, explode product lines,
and roll events up per client.

The staged event table is one wide projection of the raw export followed by a
single deduplicating shuffle on ``event_id``. Every parameter a later model
needs is extracted here once, so downstream jobs read plain columns. The
projection is lazy: a job that needs three columns gets a scan of only the
fields those columns come from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import keys, params
from starloom.functions.keys import sk

# Columns of the published staging event table.
STAGED_EVENT_COLUMNS = (
    "event_id", "event_date_dt", "event_timestamp_utc", "event_name", "user_pseudo_id", "user_id",
    "ga_session_id", "ga_session_number", "param_transaction_id", "param_currency",
    "page_location", "page_title", "page_referrer", "traffic_campaign", "traffic_term",
    "traffic_content", "traffic_source_source", "traffic_source_medium", "device_category",
    "device_operating_system", "device_web_browser", "geo_country", "geo_region", "geo_city",
    "ecommerce_purchase_revenue", "ecommerce_refund_value", "platform", "stream_id", "table_suffix",
)

#: Raw bags and structs that no table is built from once their values are extracted.
BAG_COLUMNS = ("event_params", "user_properties", "privacy_info", "user_ltv")

DEVICE_FIELDS = (
    ("category", "device_category"),
    ("mobile_brand_name", "device_mobile_brand_name"),
    ("mobile_model_name", "device_mobile_model_name"),
    ("mobile_marketing_name", "device_mobile_marketing_name"),
    ("mobile_os_hardware_model", "device_mobile_os_hardware_model"),
    ("operating_system", "device_operating_system"),
    ("operating_system_version", "device_operating_system_version"),
    ("vendor_id", "device_vendor_id"),
    ("advertising_id", "device_advertising_id"),
    ("language", "device_language"),
    ("is_limited_ad_tracking", "device_is_limited_ad_tracking"),
    ("time_zone_offset_seconds", "device_time_zone_offset_seconds"),
    ("web_info.browser", "device_web_browser"),
    ("web_info.browser_version", "device_web_browser_version"),
)
GEO_FIELDS = ("continent", "sub_continent", "country", "region", "metro", "city")
APP_FIELDS = ("id", "version", "install_store", "firebase_app_id", "install_source")
TRAFFIC_FIELDS = ("name", "medium", "source")
ECOMMERCE_FIELDS = (
    "total_item_quantity", "unique_items", "transaction_id", "purchase_revenue",
    "purchase_revenue_in_usd", "refund_value", "refund_value_in_usd", "shipping_value",
    "shipping_value_in_usd", "tax_value", "tax_value_in_usd",
)


def struct_columns() -> list[Column]:
    """Nested device, geo, app, traffic, hostname and ecommerce fields as
    prefixed top-level columns; a NULL struct gives NULL fields."""
    cols = [F.col(f"device.{f}").alias(name) for f, name in DEVICE_FIELDS]
    cols.append(F.col("event_dimensions.hostname").alias("event_dimensions_hostname"))
    cols += [F.col(f"geo.{f}").alias(f"geo_{f}") for f in GEO_FIELDS]
    cols += [F.col(f"app_info.{f}").alias(f"app_{f}") for f in APP_FIELDS]
    cols += [F.col(f"traffic_source.{f}").alias(f"traffic_source_{f}") for f in TRAFFIC_FIELDS]
    cols += [F.col(f"ecommerce.{f}").alias(f"ecommerce_{f}") for f in ECOMMERCE_FIELDS]
    return cols


STAGED_PARAMS = (
    "ga_session_id", "ga_session_number", "transaction_id", "currency", "page_location", "page_title",
    "page_referrer", "page_path", "campaign", "term", "content", "content_group1", "coupon",
    "affiliation", "shipping_tier", "engagement_time_msec",
)


def _value(key: str) -> Column:
    return F.col(f"_p_{key}")["value"]


def event_id_column(session_id: Column | None = None) -> Column:
    """Surrogate event key: pseudo id, name, raw microseconds, bundle, stream and
    session id (first ``ga_session_id`` entry's int slot, -1 when absent)."""
    if session_id is None:
        session_id = params.param_slot("event_params", "ga_session_id", "int")
    session = F.coalesce(session_id, F.lit(-1).cast("long"))
    return sk("user_pseudo_id", "event_name", "event_timestamp", "event_bundle_sequence_id",
              "stream_id", session)


def time_columns() -> list[Column]:
    """Microsecond epochs as UTC instants and the export date as a date."""
    ts = F.col("event_timestamp")
    offset = F.col("event_server_timestamp_offset")
    return [
        F.try_to_date(F.col("event_date"), "yyyyMMdd").alias("event_date_dt"),
        F.timestamp_micros(ts).alias("event_timestamp_utc"),
        F.timestamp_micros(F.col("event_previous_timestamp")).alias("event_previous_timestamp_utc"),
        offset.alias("event_server_timestamp_offset_us"),
        F.when(offset.isNotNull(), F.timestamp_micros(ts + offset)).alias("event_server_timestamp_utc"),
        F.timestamp_micros(F.col("user_first_touch_timestamp")).alias("user_first_touch_timestamp_utc"),
    ]


def event_projection(raw: DataFrame) -> DataFrame:
    """One flattened, typed row per raw row (before deduplication)."""
    entries = params.with_entries(raw, "event_params", STAGED_PARAMS)
    text = params.string_form
    return entries.select(
        event_id_column(_value("ga_session_id")["int_value"]).alias("event_id"),
        *time_columns(),
        "event_name", "event_value_in_usd", "event_bundle_sequence_id", "user_id", "user_pseudo_id",
        "privacy_info", "user_ltv", "user_properties", "event_params",
        _value("ga_session_id")["int_value"].alias("ga_session_id"),
        _value("ga_session_number")["int_value"].alias("ga_session_number"),
        _value("transaction_id")["string_value"].alias("param_transaction_id"),
        _value("currency")["string_value"].alias("param_currency"),
        text(_value("page_location")).alias("page_location"),
        text(_value("page_title")).alias("page_title"),
        text(_value("page_referrer")).alias("page_referrer"),
        text(_value("page_path")).alias("page_path"),
        text(_value("campaign")).alias("traffic_campaign"),
        text(_value("term")).alias("traffic_term"),
        text(_value("content")).alias("traffic_content"),
        text(_value("content_group1")).alias("content_group"),
        text(_value("coupon")).alias("param_coupon"),
        text(_value("affiliation")).alias("param_affiliation"),
        text(_value("shipping_tier")).alias("shipping_tier"),
        params.int_form(_value("engagement_time_msec")).alias("engagement_time_msec"),
        *struct_columns(),
        "stream_id", "platform", "items", "table_suffix",
    )


# Order among rows sharing an event id: the latest shard wins; conflicting
# copies within one shard are settled by plain export fields, compared in this
# order (greater first, NULL last), so reruns always keep the same row. Only
# fields read straight from the export are used, so the tie-break adds no
# parameter parsing to jobs that do not need those columns.
TIE_BREAK_COLUMNS = (
    "event_date_dt", "user_id", "device_category", "device_operating_system", "device_web_browser",
    "geo_country", "geo_region", "geo_city", "traffic_source_source", "traffic_source_medium",
    "ecommerce_purchase_revenue", "ecommerce_refund_value", "platform",
)


def dedupe_order() -> list[Column]:
    return [F.col("table_suffix").desc()] + [F.col(c).desc_nulls_last() for c in TIE_BREAK_COLUMNS]


def dedupe_events(projected: DataFrame) -> DataFrame:
    """One row per ``event_id``, preferring the greatest shard suffix.

    Columns stay top-level, so later projections prune them.  Rows are dealt by
    event first: else Spark sorts them before the shuffle too, to drop copies
    early.  Copies are few, and sorting whole input splits spills to disk.
    """
    return _newest(projected.repartition("event_id"), "event_id")


def dedupe_within_shards(projected: DataFrame) -> DataFrame:
    """One row per event in each shard that has it."""
    return _newest(projected.repartition("event_id"), "event_id", "table_suffix")


def stage_events_by_time(raw_daily: DataFrame) -> DataFrame:
    """The rows of :func:`stage_events`, with each partition holding a range of time.

    An event's copies share its time, which is part of its id.  So one shuffle
    serves both for finding copies and for writing a table by date.
    """
    projected = event_projection(raw_daily).repartitionByRange("event_timestamp_utc")
    return _newest(projected, "event_timestamp_utc", "event_id")


def _newest(projected: DataFrame, *event: str) -> DataFrame:
    w = Window.partitionBy(*event).orderBy(*dedupe_order())
    return (
        projected.withColumn("_copy", F.row_number().over(w))
        .where(F.col("_copy") == 1)
        .drop("_copy")
    )


def stage_events(raw_daily: DataFrame, **derived: Column) -> DataFrame:
    """The staged event table (wide form): flattened, keyed, deduplicated.

    Columns ``derived`` from staged ones are added before the shuffle that finds
    copies, so a job that needs a few values of a parameter bag does not move the bag.
    """
    return dedupe_events(event_projection(raw_daily).withColumns(derived))


def staged_event_table(staged: DataFrame) -> DataFrame:
    """The published staging columns."""
    return staged.select(*STAGED_EVENT_COLUMNS)


def event_context_keys(df: DataFrame, date_col: str = "event_date_dt") -> DataFrame:
    """Adds user, session, date, device, geo, traffic and page keys."""
    return df.select(
        "*",
        keys.user_key("user_pseudo_id").alias("user_key"),
        keys.session_key("user_pseudo_id", "ga_session_id").alias("session_key"),
        keys.date_key(date_col).alias("date_key"),
        keys.device_key("device_category", "device_operating_system",
                        "device_operating_system_version", "device_web_browser",
                        "device_web_browser_version").alias("device_key"),
        keys.geo_key("geo_country", "geo_region", "geo_city").alias("geo_key"),
        keys.traffic_key("traffic_source_source", "traffic_source_medium", "traffic_campaign",
                         "traffic_content", "traffic_term").alias("traffic_key"),
    )


ITEM_FIELDS = (
    "item_name", "item_variant", "item_brand", "item_category", "item_category2", "item_category3",
    "item_category4", "item_category5",
)
ITEM_EXTRA_FIELDS = (
    "coupon", "affiliation", "location_id", "item_list_id", "item_list_name", "item_list_index",
    "promotion_id", "promotion_name", "creative_name", "creative_slot",
)


def stage_items(staged: DataFrame, event_columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per product line with a non-NULL ``item_id``, for every event name.

    ``item_index`` is the 0-based position in the original array, taken before
    lines without an id are dropped. Extra ``event_columns`` of the staged
    event ride along, so order facts need no join back to events.
    """
    base = ("event_id", "event_name", "user_pseudo_id", "event_date_dt", "event_timestamp_utc",
            "param_transaction_id", "param_currency")
    carry = list(dict.fromkeys(base + tuple(event_columns)))
    exploded = staged.where(F.size("items") > 0).select(
        *carry, F.posexplode("items").alias("item_index", "item")
    )
    it = F.col("item")
    return exploded.where(it["item_id"].isNotNull()).select(
        *carry,
        F.col("item_index").cast("long").alias("item_index"),
        sk("event_id", F.col("item_index").cast("long")).alias("event_item_key"),
        keys.item_key(it["item_id"], it["item_name"], it["item_variant"]).alias("item_key"),
        it["item_id"].alias("product_item_id"),
        *[it[f].alias(f) for f in ITEM_FIELDS],
        it["price"].alias("item_price"),
        it["price_in_usd"].alias("item_price_in_usd"),
        it["quantity"].alias("item_quantity"),
        it["item_revenue"].alias("item_revenue"),
        it["item_revenue_in_usd"].alias("item_revenue_in_usd"),
        it["item_refund"].alias("item_refund"),
        it["item_refund_in_usd"].alias("item_refund_in_usd"),
        *[it[f].alias(f"item_{f}") for f in ITEM_EXTRA_FIELDS],
    )


STAGED_ITEM_COLUMNS = (
    "event_id", "item_index", "event_item_key", "item_key", "product_item_id", "event_name",
    "user_pseudo_id", "event_date_dt", "event_timestamp_utc", "item_name", "item_variant",
    "item_brand", "item_category", "item_price", "item_quantity", "item_revenue", "item_refund",
    "param_transaction_id", "param_currency",
)
