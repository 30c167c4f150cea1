"""Operators checked against brute-force versions on small invented rows."""

import datetime as dt
import random
import re

import numpy as np
import pytest

from starloom.operators import dimensions, quality, snapshots, staging
from tests.rows import event, frame


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(3)
    rows = []
    for key in ("a", "b", "c"):
        for _ in range(rng.randrange(1, 60)):
            rows.append((key, float(rng.choice([1.25, 2.5, 3.0, 7.75, 10.0, 99.5]))))
    rows.append(("d", None))
    df = spark.createDataFrame(rows, "item_key string, item_price double")
    got = {r.item_key: (r.p50_price, r.p90_price) for r in dimensions.item_price_percentiles(df).collect()}
    assert "d" not in got
    for key in ("a", "b", "c"):
        prices = [p for k, p in rows if k == key]
        assert got[key][0] == pytest.approx(np.percentile(prices, 50))
        assert got[key][1] == pytest.approx(np.percentile(prices, 90))


def test_approximate_percentiles_have_bounded_rank_error(spark):
    rng = random.Random(5)
    rows = [("k", float(rng.randrange(0, 100000)) / 4) for _ in range(5000)]
    df = spark.createDataFrame(rows, "item_key string, item_price double")
    (r,) = dimensions.item_price_percentiles_approx(df).collect()
    prices = sorted(p for _, p in rows)
    n = len(prices)
    for q, v in ((0.5, r.p50_price), (0.9, r.p90_price)):
        ranks = [i + 1 for i, p in enumerate(prices) if p == v]
        assert ranks and min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def _snapshot(uid, day, user_id, touch_hour):
    touch = int(dt.datetime(2025, 1, day, touch_hour, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    return (uid, "s", user_id, None, touch, [], None, [], None, f"202501{day:02d}")


SNAP_SCHEMA = (
    "pseudo_user_id string, stream_id string, user_id string, first_touch_timestamp bigint, "
    "last_touch_timestamp bigint, user_properties array<struct<key string, value struct<string_value string, "
    "int_value bigint, float_value double, double_value double, set_timestamp_micros bigint>>>, "
    "predictions struct<in_app_purchase_score_7d double, purchase_score_7d double, churn_score_7d double, "
    "revenue_28d_in_usd double>, audiences array<struct<id bigint, name string, "
    "membership_start_timestamp_micros bigint, membership_expiry_timestamp_micros bigint, npa boolean>>, "
    "user_ltv struct<revenue double, currency string>, snapshot_date string"
)


def test_history_built_day_by_day_equals_full_build(spark):
    rows = [
        _snapshot("c1", 1, None, 9), _snapshot("c1", 2, "m1", 9), _snapshot("c1", 2, "m1", 9),
        _snapshot("c1", 3, "m1", 10), _snapshot("c1", 4, "m2", 8), _snapshot("c2", 1, "x", 5),
        _snapshot("c2", 3, "x", 5),
    ]
    full = snapshots.user_snapshot_history(spark.createDataFrame(rows, SNAP_SCHEMA))
    history = None
    for day in ("20250101", "20250102", "20250103", "20250104"):
        batch = spark.createDataFrame([r for r in rows if r[-1] == day], SNAP_SCHEMA)
        if history is None:
            history = snapshots.user_snapshot_history(batch)
        else:
            history = snapshots.apply_snapshot(history, batch)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, history.collect()))
    c1 = [r for r in full.collect() if r.pseudo_user_id == "c1"]
    assert [r.user_id for r in sorted(c1, key=lambda r: r.valid_from)] == [None, "m1", "m2"]
    assert sum(r.is_current for r in c1) == 1


def test_checks_catch_planted_faults(spark):
    child = spark.createDataFrame([("e1", "p1"), ("e2", "p9"), ("e3", None)], "event_id string, page_key string")
    parent = spark.createDataFrame([("p1",)], "page_key string")
    orphans = quality.check_relationships(child, "page_key", parent, "page_key").collect()
    assert [r.event_id for r in orphans] == ["e2"]
    dupes = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert [(r.k, r.occurrences) for r in quality.check_unique(dupes, "k").collect()] == [("a", 2)]
    nulls = {r.column_name: r.null_rows for r in quality.check_not_null(dupes, ["k"]).collect()}
    assert nulls == {"k": 2}
    cats = spark.createDataFrame([("mobile",), ("Mobile",), ("tv",), ("tv",), (None,)], "c string")
    bad = {r.value: r.rows for r in quality.check_accepted_values(cats, "c", ["mobile"]).collect()}
    assert bad == {"Mobile": 1, "tv": 2}


def _planned(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_are_found_with_one_shuffle_and_no_sort_before_it(spark):
    shards = [event("u1", "page_view", "2025-01-05 23:59:00", 1),
              event("u1", "page_view", "2025-01-05 23:59:00", 1, suffix="20250106", event_date="20250106"),
              event("u2", "page_view", "2025-01-05 10:00:00", 2)]
    for stage in (staging.stage_events, staging.stage_events_by_time):
        staged = stage(frame(spark, shards))
        above, below = re.split(r"\bExchange\b", _planned(staged))
        assert "Sort" in above and "Sort" not in below
        assert {(r.user_pseudo_id, r.table_suffix) for r in staged.collect()} == {("u1", "20250106"), ("u2", "20250105")}


def test_rows_with_repeated_values_are_found_without_moving_rows(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3), (None, 4), (None, 5)], "key string, value int")
    found = quality.duplicate_rows(rows, "key")
    assert sorted(tuple(row) for row in found.collect()) == [("a", 1), ("a", 3)]
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
