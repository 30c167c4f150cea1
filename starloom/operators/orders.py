"""Orders and order lines.

Orders are identified by the string slot of the ``transaction_id`` event
parameter. A purchase may be resent, so each order comes from its latest
purchase event and each line from the latest event carrying that line
position. Every "latest" pick is a ``max_by`` aggregate: partial aggregation
collapses resends map-side, so even one transaction id shared by a third of
all purchases (the empty id, say) does not land whole on one task.

All per-transaction aggregates are grouped on the transaction id, so joining
them is a co-partitioned join rather than a fresh shuffle of each side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.config import materialize
from starloom.functions import keys
from starloom.operators.staging import event_context_keys, stage_items

TXN = "param_transaction_id"
ORDER_EVENTS = ("purchase", "refund")


def _order() -> Column:
    return F.struct(F.col("event_timestamp_utc"), F.col("event_id"))


ORDER_EVENT_COLUMNS = (
    "event_id", "event_name", "event_date_dt", "event_timestamp_utc", "user_pseudo_id", "ga_session_id",
    TXN, "param_currency", "param_coupon", "param_affiliation", "shipping_tier",
    "ecommerce_purchase_revenue", "ecommerce_tax_value", "ecommerce_shipping_value",
    "ecommerce_refund_value", "items", "device_category", "device_operating_system",
    "device_operating_system_version", "device_web_browser", "device_web_browser_version",
    "geo_country", "geo_region", "geo_city", "traffic_source_source", "traffic_source_medium",
    "traffic_campaign", "traffic_content", "traffic_term",
)


def order_events(staged: DataFrame) -> DataFrame:
    """Purchase and refund events with a transaction id, written once to the
    checkpoint folder: every order table reads this small slice several times
    (latest purchase, lines, refunds) instead of re-staging all events."""
    return materialize(
        staged.where(F.col("event_name").isin(*ORDER_EVENTS) & F.col(TXN).isNotNull())
        .select(*ORDER_EVENT_COLUMNS)
    )


def purchases(staged: DataFrame) -> DataFrame:
    """Purchase events with a transaction id (an empty id counts)."""
    return staged.where((F.col("event_name") == "purchase") & F.col(TXN).isNotNull())


def refunds(staged: DataFrame) -> DataFrame:
    """Refund events with a transaction id; a refund needs no matching purchase."""
    return staged.where((F.col("event_name") == "refund") & F.col(TXN).isNotNull())


LINE_EVENT_COLUMNS = (
    "ga_session_id", "user_key", "session_key", "device_key", "geo_key", "traffic_key",
)


def purchase_lines(staged: DataFrame) -> DataFrame:
    """Product lines of purchase events, with the event's context keys."""
    return stage_items(event_context_keys(purchases(staged)), LINE_EVENT_COLUMNS)


LINE_FIELDS = (
    "event_id", "event_timestamp_utc", "user_pseudo_id", "param_currency", *LINE_EVENT_COLUMNS,
    "item_key", "product_item_id", "item_name", "item_brand", "item_variant", "item_category",
    "item_category2", "item_category3", "item_category4", "item_category5", "item_price",
    "item_quantity", "item_revenue", "item_coupon", "item_affiliation",
)


def dedupe_order_lines(lines: DataFrame) -> DataFrame:
    """One row per (transaction, line position): the latest event's version,
    by (time, event id) descending."""
    latest = F.max_by(F.struct(*LINE_FIELDS), _order())
    return (
        lines.groupBy(F.col(TXN).alias("transaction_id"), "item_index")
        .agg(latest.alias("_l"))
        .select("transaction_id", "item_index", "_l.*")
    )


def order_item_rollup(deduped_lines: DataFrame) -> DataFrame:
    """Per transaction: lines, distinct products, quantity and item revenue."""
    return deduped_lines.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("line_items"),
        F.countDistinct("product_item_id").alias("distinct_items"),
        F.sum("item_quantity").alias("items_quantity"),
        F.sum("item_revenue").alias("items_revenue"),
    )


def refund_lines(staged: DataFrame) -> DataFrame:
    return stage_items(refunds(staged))


def order_refunds(staged: DataFrame) -> DataFrame:
    """Per refunded transaction: the refund events' total value, else the
    refunded lines' revenue, and the refunded quantity."""
    events = refunds(staged).groupBy(F.col(TXN).alias("transaction_id")).agg(
        F.sum("ecommerce_refund_value").alias("_event_total")
    )
    lines = refund_lines(staged).groupBy(F.col(TXN).alias("transaction_id")).agg(
        F.sum("item_revenue").alias("_line_revenue"),
        F.sum("item_quantity").alias("refunded_items_qty"),
    )
    return events.join(lines, "transaction_id", "left").select(
        "transaction_id",
        F.coalesce("_event_total", "_line_revenue").alias("refund_value"),
        "refunded_items_qty",
    )


def order_line_refunds(staged: DataFrame) -> DataFrame:
    """Refunded quantity and revenue per (transaction, product key); revenue is
    summed whatever its sign."""
    return refund_lines(staged).groupBy(F.col(TXN).alias("transaction_id"), "item_key").agg(
        F.sum("item_quantity").alias("refunded_quantity"),
        F.sum("item_revenue").alias("refunded_revenue"),
    )


ORDER_FIELDS = (
    "event_id", "event_timestamp_utc", "user_pseudo_id", "ga_session_id", "param_currency",
    "user_key", "session_key", "device_key", "geo_key", "traffic_key", "param_coupon",
    "param_affiliation", "shipping_tier", "ecommerce_purchase_revenue", "ecommerce_tax_value",
    "ecommerce_shipping_value",
)

FACT_ORDER_COLUMNS = (
    "order_key", "user_key", "session_key", "date_key", "device_key", "geo_key", "traffic_key",
    "transaction_id", "user_pseudo_id", "ga_session_id", "currency", "order_ts", "order_date",
    "revenue", "tax", "shipping", "line_items", "distinct_items", "items_quantity",
    "items_revenue", "refund_value", "refunded_items_qty", "net_revenue", "avg_item_price",
    "revenue_mismatch_flag", "has_refund_flag", "order_coupon", "order_affiliation", "shipping_tier",
)


def latest_purchases(staged: DataFrame) -> DataFrame:
    """The latest purchase event per transaction, with its context keys."""
    return (
        event_context_keys(purchases(staged))
        .groupBy(F.col(TXN).alias("transaction_id"))
        .agg(F.max_by(F.struct(*ORDER_FIELDS), _order()).alias("_o"))
        .select("transaction_id", "_o.*")
    )


def fact_order(staged: DataFrame) -> DataFrame:
    """One row per transaction from its latest purchase, with line rollups,
    refunds, net revenue and flags."""
    staged = order_events(staged)
    lines = dedupe_order_lines(purchase_lines(staged))
    joined = (
        latest_purchases(staged)
        .join(order_item_rollup(lines), "transaction_id", "left")
        .join(order_refunds(staged), "transaction_id", "left")
    )
    order_date = F.to_date("event_timestamp_utc")
    revenue = F.coalesce(F.col("ecommerce_purchase_revenue"), F.lit(0.0))
    refund = F.coalesce(F.col("refund_value"), F.lit(0.0))
    return joined.select(
        keys.sk("transaction_id").alias("order_key"),
        "user_key", "session_key",
        keys.date_key(order_date).alias("date_key"),
        "device_key", "geo_key", "traffic_key", "transaction_id", "user_pseudo_id", "ga_session_id",
        F.col("param_currency").alias("currency"),
        F.col("event_timestamp_utc").alias("order_ts"),
        order_date.alias("order_date"),
        revenue.alias("revenue"),
        F.coalesce(F.col("ecommerce_tax_value"), F.lit(0.0)).alias("tax"),
        F.coalesce(F.col("ecommerce_shipping_value"), F.lit(0.0)).alias("shipping"),
        "line_items", "distinct_items", "items_quantity", "items_revenue", "refund_value",
        "refunded_items_qty",
        (revenue - refund).alias("net_revenue"),
        F.try_divide(revenue, F.when(F.col("items_quantity") != 0, F.col("items_quantity")))
        .alias("avg_item_price"),
        (F.abs(F.coalesce(F.col("items_revenue"), F.lit(0.0)) - revenue) > 0.01).alias("revenue_mismatch_flag"),
        (refund > 0).alias("has_refund_flag"),
        F.col("param_coupon").alias("order_coupon"),
        F.col("param_affiliation").alias("order_affiliation"),
        "shipping_tier",
    )


FACT_ORDER_ITEM_COLUMNS = (
    "order_item_key", "order_key", "user_key", "session_key", "date_key", "device_key", "geo_key",
    "traffic_key", "transaction_id", "user_pseudo_id", "ga_session_id", "currency", "order_ts",
    "order_date", "item_key", "product_item_id", "item_name", "item_brand", "item_variant",
    "item_category1", "item_category2", "item_category3", "item_category4", "item_category5",
    "item_index", "item_price", "item_quantity", "item_revenue", "refunded_item_quantity",
    "refunded_item_revenue", "net_item_quantity", "net_item_revenue", "item_discount_value",
    "purchase_unit_price", "effective_unit_price", "item_coupon", "item_affiliation",
)


def _nonzero(c: Column) -> Column:
    return F.when(c != 0, c)


def fact_order_item(staged: DataFrame, items_dim: DataFrame) -> DataFrame:
    """One row per purchased line: attributes preferring the product
    dimension's latest values, refunds, net amounts, discount and unit prices.

    Every line of a product in a transaction receives that product's whole
    refund. The product dimension is joined on its key; adaptive execution
    broadcasts it when its measured size is small enough.
    """
    staged = order_events(staged)
    lines = dedupe_order_lines(purchase_lines(staged))
    dim = items_dim.select(
        "item_key",
        F.col("item_name_latest").alias("_d_name"),
        F.col("item_brand_latest").alias("_d_brand"),
        F.col("item_variant_latest").alias("_d_variant"),
        *[F.col(c).alias(f"_d_{c}") for c in
          ("item_category", "item_category2", "item_category3", "item_category4", "item_category5")],
    )
    refunds_by_line = order_line_refunds(staged)
    joined = (
        lines.join(refunds_by_line, ["transaction_id", "item_key"], "left")
        .join(dim, "item_key", "left")
    )
    qty = F.col("item_quantity")
    rev = F.col("item_revenue")
    order_date = F.to_date("event_timestamp_utc")
    net_qty = F.when(qty.isNotNull(), F.greatest(qty - F.coalesce(F.col("refunded_quantity"), F.lit(0)), F.lit(0)))
    net_rev = rev - F.coalesce(F.col("refunded_revenue"), F.lit(0.0))
    discount = F.greatest(
        F.coalesce(F.col("item_price"), F.lit(0.0)) * F.coalesce(qty, F.lit(0))
        - F.coalesce(rev, F.lit(0.0)),
        F.lit(0.0),
    )
    return joined.select(
        keys.sk("transaction_id", "item_index").alias("order_item_key"),
        keys.sk("transaction_id").alias("order_key"),
        "user_key", "session_key",
        keys.date_key(order_date).alias("date_key"),
        "device_key", "geo_key", "traffic_key", "transaction_id", "user_pseudo_id", "ga_session_id",
        F.col("param_currency").alias("currency"),
        F.col("event_timestamp_utc").alias("order_ts"),
        order_date.alias("order_date"),
        "item_key", "product_item_id",
        F.coalesce("_d_name", "item_name").alias("item_name"),
        F.coalesce("_d_brand", "item_brand").alias("item_brand"),
        F.coalesce("_d_variant", "item_variant").alias("item_variant"),
        F.coalesce("_d_item_category", "item_category").alias("item_category1"),
        *[F.coalesce(f"_d_item_category{i}", f"item_category{i}").alias(f"item_category{i}")
          for i in range(2, 6)],
        "item_index", "item_price", "item_quantity", "item_revenue",
        F.col("refunded_quantity").alias("refunded_item_quantity"),
        F.col("refunded_revenue").alias("refunded_item_revenue"),
        net_qty.alias("net_item_quantity"),
        net_rev.alias("net_item_revenue"),
        discount.alias("item_discount_value"),
        F.try_divide(rev, _nonzero(qty)).alias("purchase_unit_price"),
        F.try_divide(net_rev, _nonzero(net_qty)).alias("effective_unit_price"),
        "item_coupon", "item_affiliation",
    )


def fact_keys_for_lines(staged: DataFrame) -> DataFrame:
    """Order and order-line keys for every purchase line (resends share keys)."""
    return purchase_lines(staged).select(
        "event_id", "item_index",
        keys.sk(TXN).alias("order_key"),
        keys.sk(TXN, "item_index").alias("order_item_key"),
    )
