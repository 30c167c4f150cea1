"""Explicit schemas of the raw analytics exports.

Exports are read with these schemas instead of inferring them, so a shard
with a missing or extra nested field still yields the same columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _s(name: str) -> StructField:
    return StructField(name, StringType(), True)


def _l(name: str) -> StructField:
    return StructField(name, LongType(), True)


def _d(name: str) -> StructField:
    return StructField(name, DoubleType(), True)


PARAM_VALUE = StructType([
    _s("string_value"), _l("int_value"), _d("float_value"), _d("double_value"),
])

PARAM_BAG = ArrayType(StructType([_s("key"), StructField("value", PARAM_VALUE, True)]), True)

SNAPSHOT_PARAM_BAG = ArrayType(StructType([
    _s("key"),
    StructField("value", StructType([
        _s("string_value"), _l("int_value"), _d("float_value"), _d("double_value"),
        _l("set_timestamp_micros"),
    ]), True),
]), True)

DEVICE = StructType([
    _s("category"), _s("mobile_brand_name"), _s("mobile_model_name"),
    _s("mobile_marketing_name"), _s("mobile_os_hardware_model"), _s("operating_system"),
    _s("operating_system_version"), _s("vendor_id"), _s("advertising_id"), _s("language"),
    _s("is_limited_ad_tracking"), _l("time_zone_offset_seconds"),
    StructField("web_info", StructType([_s("browser"), _s("browser_version")]), True),
])

GEO = StructType([
    _s("continent"), _s("sub_continent"), _s("country"), _s("region"), _s("metro"), _s("city"),
])

APP_INFO = StructType([
    _s("id"), _s("version"), _s("install_store"), _s("firebase_app_id"), _s("install_source"),
])

TRAFFIC_SOURCE = StructType([_s("name"), _s("medium"), _s("source")])

ECOMMERCE = StructType([
    _l("total_item_quantity"), _l("unique_items"), _s("transaction_id"),
    _d("purchase_revenue"), _d("purchase_revenue_in_usd"),
    _d("refund_value"), _d("refund_value_in_usd"),
    _d("shipping_value"), _d("shipping_value_in_usd"),
    _d("tax_value"), _d("tax_value_in_usd"),
])

ITEM = StructType([
    _s("item_id"), _s("item_name"), _s("item_brand"), _s("item_variant"),
    _s("item_category"), _s("item_category2"), _s("item_category3"), _s("item_category4"),
    _s("item_category5"),
    _d("price_in_usd"), _d("price"), _l("quantity"),
    _d("item_revenue_in_usd"), _d("item_revenue"), _d("item_refund_in_usd"), _d("item_refund"),
    _s("coupon"), _s("affiliation"), _s("location_id"), _s("item_list_id"), _s("item_list_name"),
    _s("item_list_index"), _s("promotion_id"), _s("promotion_name"), _s("creative_name"),
    _s("creative_slot"),
])

RAW_EVENTS = StructType([
    _s("event_date"),
    _l("event_timestamp"),
    _s("event_name"),
    StructField("event_params", PARAM_BAG, True),
    _l("event_previous_timestamp"),
    _d("event_value_in_usd"),
    _l("event_bundle_sequence_id"),
    _l("event_server_timestamp_offset"),
    _s("user_id"),
    _s("user_pseudo_id"),
    StructField("privacy_info", StructType([_s("analytics_storage"), _s("ads_storage")]), True),
    StructField("user_properties", PARAM_BAG, True),
    _l("user_first_touch_timestamp"),
    StructField("user_ltv", StructType([_d("revenue"), _s("currency")]), True),
    StructField("device", DEVICE, True),
    StructField("geo", GEO, True),
    StructField("app_info", APP_INFO, True),
    StructField("traffic_source", TRAFFIC_SOURCE, True),
    _s("stream_id"),
    _s("platform"),
    StructField("event_dimensions", StructType([_s("hostname")]), True),
    StructField("ecommerce", ECOMMERCE, True),
    StructField("items", ArrayType(ITEM, True), True),
    _s("table_suffix"),
])

USER_SNAPSHOTS = StructType([
    _s("pseudo_user_id"),
    _s("stream_id"),
    _s("user_id"),
    _l("first_touch_timestamp"),
    _l("last_touch_timestamp"),
    StructField("user_properties", SNAPSHOT_PARAM_BAG, True),
    StructField("predictions", StructType([
        _d("in_app_purchase_score_7d"), _d("purchase_score_7d"), _d("churn_score_7d"),
        _d("revenue_28d_in_usd"),
    ]), True),
    StructField("audiences", ArrayType(StructType([
        _l("id"), _s("name"), _l("membership_start_timestamp_micros"),
        _l("membership_expiry_timestamp_micros"), StructField("npa", BooleanType(), True),
    ]), True), True),
    StructField("user_ltv", StructType([_d("revenue"), _s("currency")]), True),
    _s("snapshot_date"),
])
