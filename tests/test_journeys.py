"""Customer journeys, baskets and anomalies on rows made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from starloom.operators import baskets, journeys, reports

EVENTS = "user_pseudo_id string, ga_session_id long, event_name string, event_timestamp_utc timestamp, event_id string, device_category string"
TRAFFIC = "user_pseudo_id string, ga_session_id long, session_start_ts timestamp, session_channel string, campaign string"
STEPS = ["view_item", "add_to_cart", "begin_checkout", "purchase"]


def _at(minute):
    return dt.datetime(2025, 1, 1) + dt.timedelta(minutes=minute)


def _funnel(spark, sessions):
    rows = [(f"u{place}", 1, name, _at(minute), f"{place}-{number}", "mobile" if number == 0 else "desktop")
            for place, events in enumerate(sessions) for number, (name, minute) in enumerate(events)]
    found = journeys.purchase_funnel(spark.createDataFrame(rows, EVENTS)).collect()
    assert {row.device_category for row in found} == {"mobile"}
    return [sum(getattr(row, name) for row in found) for name in ("sessions", "viewed", "added", "checked_out", "purchased")]


def test_funnel_steps_must_follow_one_another(spark):
    assert _funnel(spark, [
        [("page_view", 0), *((name, 10) for name in reversed(STEPS))],          # equal times are in order
        [("view_item", 0), ("add_to_cart", 70), ("scroll", 71), ("begin_checkout", 200), ("purchase", 201)],
        [("add_to_cart", 0), ("view_item", 1), ("begin_checkout", 2), ("purchase", 3)],
        [("scroll", 0), ("view_item", 5), ("add_to_cart", 1), ("add_to_cart", 65), ("purchase", 66)],
        [("purchase", 0)],
    ]) == [5, 4, 3, 2, 2]


def test_funnel_equals_a_walk_through_each_session(spark):
    pick = random.Random(9)
    sessions = [[("start", 0)] + [(pick.choice(STEPS), pick.randrange(240)) for _ in range(pick.randrange(12))] for _ in range(150)]
    expected = Counter()
    for events in sessions:
        reached = 0
        for _, step in sorted((minute, STEPS.index(name) + 1) for name, minute in events if name in STEPS):
            reached += step == reached + 1
        expected.update(range(reached + 1))
    assert _funnel(spark, sessions) == [expected[step] for step in range(5)]


def test_credit_equals_pairing_orders_with_their_sessions(spark):
    pick = random.Random(3)
    visits = [(f"u{pick.randrange(12)}", number, _at(pick.randrange(60)), pick.choice(["Direct", "Direct", "Email", "Display"]),
               pick.choice(["", "sale"])) for number in range(80)] + [(None, 999, _at(0), "Email", "")]
    orders = [(f"u{pick.randrange(14)}", _at(pick.randrange(60)), float(pick.randrange(1, 90))) for _ in range(60)] + [(None, _at(5), 7.0)]
    found = journeys.campaign_order_attribution(
        spark.createDataFrame(visits, TRAFFIC), spark.createDataFrame(orders, "user_pseudo_id string, order_ts timestamp, revenue double"))
    expected = defaultdict(lambda: [0, 0.0, 0.0, 0.0])
    for client, at, revenue in orders:
        touches = sorted((start, number, channel, campaign) for user, number, start, channel, campaign in visits
                         if client is not None and user == client and start <= at) or [(at, 0, "Unassigned", "")]
        last = [touch for touch in touches if touch[2] != "Direct"] or touches
        expected[touches[0][2:]][1] += revenue
        expected[last[-1][2:]][0] += 1
        expected[last[-1][2:]][2] += revenue
        for touch in touches:
            expected[touch[2:]][3] += revenue / len(touches)
    rounded = lambda values: [round(value, 6) for value in values]
    assert {(row[0], row[1]): rounded(row[2:]) for row in found.collect()} == {key: rounded(value) for key, value in expected.items()}


def test_products_of_small_and_large_orders_are_paired(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PRODUCTS_PER_TASK", 5)
    pick = random.Random(1)
    orders = {f"o{number}": {f"p{pick.randrange(30)}" for _ in range(pick.choice([1, 2, 4, 17]))} for number in range(25)}
    lines = [(order, product) for order, products in orders.items() for product in products] * 2
    found = baskets.products_bought_together(spark.createDataFrame(lines, "order_key string, product_item_id string"))
    held = Counter(product for products in orders.values() for product in products)
    together = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
    assert {(row.item_a, row.item_b): (row.orders_together, row.orders_a, row.orders_b, round(row.lift, 9)) for row in found.collect()} == {
        (a, b): (count, held[a], held[b], round(count * 25 / (held[a] * held[b]), 9)) for (a, b), count in together.items()}


def test_days_without_events_count_as_zero(spark):
    start = dt.date(2025, 1, 1)
    rows = [("steady", start + dt.timedelta(days=day)) for day in range(12) if day != 9 for _ in range(3)]
    rows += [("rare", start + dt.timedelta(days=11)), ("steady", None)]
    found = {(row.event_name, (row.event_date_dt - start).days): row for row in reports.daily_event_anomalies(
        spark.createDataFrame(rows, "event_name string, event_date_dt date")).collect()}
    assert len(found) == 24 and found["steady", 6].is_anomaly is None and found["steady", 6].deviation is None
    assert [day for day in range(7, 12) if found["steady", day].is_anomaly] == [9]
    assert found["steady", 9].events == 0 and found["steady", 9].expected_events == 3.0
    assert found["rare", 11].is_anomaly and not found["rare", 10].is_anomaly


def test_cohorts_start_whole_and_hold_all_clients(spark):
    rows = [("a", _at(0)), ("a", _at(8 * 1440)), ("b", _at(5)), ("c", _at(9 * 1440)), ("c", _at(9 * 1440)), (None, _at(0))]
    orders = spark.createDataFrame([("a", dt.date(2025, 1, 9), 10.0), (None, dt.date(2025, 1, 9), 5.0)], "user_pseudo_id string, order_date date, revenue double")
    found = journeys.acquisition_cohorts(spark.createDataFrame(rows, "user_pseudo_id string, event_timestamp_utc timestamp"), orders)
    first, second = dt.date(2024, 12, 30), dt.date(2025, 1, 6)
    assert sorted(tuple(row) for row in found.collect()) == [
        (first, 0, 2, 2, 1.0, 0, 0.0), (first, 1, 2, 1, 0.5, 1, 10.0), (second, 0, 1, 1, 1.0, 0, 0.0)]
    assert found.where("weeks_since = 0").agg(F.sum("cohort_clients")).first()[0] == 3
