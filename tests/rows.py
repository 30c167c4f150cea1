"""Builders for small raw export rows used by the tests.

All rows are invented for the tests; ids, URLs and amounts are made up.
"""

from __future__ import annotations

import datetime as dt

from starloom.sources.schema import RAW_EVENTS

UTC = dt.timezone.utc


def micros(ts: str) -> int:
    """``YYYY-MM-DD HH:MM:SS[.ffffff]`` in UTC as epoch microseconds."""
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in ts else "%Y-%m-%d %H:%M:%S"
    t = dt.datetime.strptime(ts, fmt).replace(tzinfo=UTC)
    return int(t.timestamp()) * 1_000_000 + t.microsecond


def param(key, string=None, int_=None, double=None, float_=None):
    return {"key": key, "value": {"string_value": string, "int_value": int_,
                                  "float_value": float_, "double_value": double}}


def item(item_id, price=None, quantity=None, revenue=None, name=None, variant=None, **extra):
    row = {f.name: None for f in RAW_EVENTS["items"].dataType.elementType.fields}
    row.update(item_id=item_id, price=price, quantity=quantity, item_revenue=revenue,
               item_name=name, item_variant=variant)
    row.update(extra)
    return row


def event(user, name, ts, session=None, params=(), items=(), suffix=None, bundle=1,
          ecommerce=None, device=None, geo=None, traffic=None, user_id=None, stream="s1",
          platform="WEB", event_date=None):
    us = micros(ts)
    day = dt.datetime.fromtimestamp(us / 1e6, UTC).strftime("%Y%m%d")
    bag = list(params)
    if session is not None:
        bag = [param("ga_session_id", int_=session)] + bag
    row = {f.name: None for f in RAW_EVENTS.fields}
    row.update(
        event_date=event_date or day, event_timestamp=us, event_name=name, event_params=bag,
        event_bundle_sequence_id=bundle, user_pseudo_id=user, user_id=user_id,
        user_properties=[], stream_id=stream, platform=platform, items=list(items),
        table_suffix=suffix or day, ecommerce=ecommerce, device=device, geo=geo,
        traffic_source=traffic,
    )
    return row


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_EVENTS)


def ecommerce(purchase_revenue=None, refund_value=None, transaction_id=None, tax=None, shipping=None):
    return {"total_item_quantity": None, "unique_items": None, "transaction_id": transaction_id,
            "purchase_revenue": purchase_revenue, "purchase_revenue_in_usd": None,
            "refund_value": refund_value, "refund_value_in_usd": None,
            "shipping_value": shipping, "shipping_value_in_usd": None,
            "tax_value": tax, "tax_value_in_usd": None}


def golden_events():
    """The eight hand-derived events (times UTC, 2021)."""
    host = "https://shop.example.com"
    a = item("A", 10.0, 2, 20.0)
    b = item("B", 20.0, 2, 30.0)
    purchase_params = [param("transaction_id", "T1")]
    return [
        event("u1", "page_view", "2021-01-26 10:00:00.900000", 1001,
              [param("page_location", "https://Shop.example.com/?utm_source=g"),
               param("engagement_time_msec", int_=4000)]),
        event("u1", "page_view", "2021-01-26 10:00:05.100000", 1001,
              [param("page_location", host + "/cart/"), param("engagement_time_msec", double=6999.5)]),
        event("u1", "purchase", "2021-01-26 10:01:00", 1001, purchase_params, [a, b],
              ecommerce=ecommerce(50.0), bundle=3),
        event("u1", "purchase", "2021-01-26 10:02:00", 1001, purchase_params, [a, b],
              ecommerce=ecommerce(50.0), bundle=4),
        event("u1", "refund", "2021-02-20 09:00:00", 1002, purchase_params, [item("A", 10.0, 1, 10.0)],
              ecommerce=ecommerce()),
        event("u2", "page_view", "2021-01-26 23:59:50", 2001, [param("page_location", host)]),
        event("u2", "scroll", "2021-01-27 00:00:20", 2001),
        event("u2", "page_view", "2021-01-27 08:00:00", None, [param("page_location", host + "/cart?gclid=1#x")]),
    ]
