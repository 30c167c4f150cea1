"""Hand-derived expectations on eight invented events."""

import datetime as dt

import pytest

from starloom.operators import dimensions, events, orders, staging
from tests.rows import frame, golden_events


@pytest.fixture(scope="module")
def staged(spark):
    return staging.stage_events(frame(spark, golden_events())).cache()


def test_pages_are_canonical(staged):
    pages = {r.page_path: r for r in dimensions.dim_page(staged).collect()}
    assert set(pages) == {"/", "/cart"}
    assert pages["/"].observed_views == 2 and pages["/cart"].observed_views == 2
    assert pages["/"].page_domain == "shop.example.com"


def test_order_from_latest_purchase(staged):
    (o,) = orders.fact_order(staged).collect()
    assert o.transaction_id == "T1" and o.order_ts == dt.datetime(2021, 1, 26, 10, 2)
    assert (o.line_items, o.items_quantity, o.items_revenue) == (2, 4, 50.0)
    assert (o.refund_value, o.net_revenue, o.avg_item_price) == (10.0, 40.0, 12.5)
    assert o.revenue_mismatch_flag is False and o.has_refund_flag is True


def test_order_lines(staged):
    items_dim = dimensions.dim_items(staging.stage_items(staged), dt.datetime(2021, 3, 1))
    lines = {r.product_item_id: r for r in orders.fact_order_item(staged, items_dim).collect()}
    a, b = lines["A"], lines["B"]
    assert (a.net_item_quantity, a.net_item_revenue, a.item_discount_value) == (1, 10.0, 0.0)
    assert (b.net_item_quantity, b.net_item_revenue, b.item_discount_value) == (2, 30.0, 10.0)
    assert b.purchase_unit_price == 15.0


def test_event_keys_are_stable_across_shards(spark):
    rows = golden_events()[:1]
    copy = dict(rows[0], table_suffix="20210127")
    staged_rows = staging.stage_events(frame(spark, rows + [copy])).collect()
    assert len(staged_rows) == 1 and staged_rows[0].table_suffix == "20210127"


def test_engagement_reads_double_slot_rounded(staged):
    got = {r.page_location: r.engagement_time_msec for r in events.fact_event(staged).collect()
           if r.page_location}
    assert got["https://shop.example.com/cart/"] == 7000
