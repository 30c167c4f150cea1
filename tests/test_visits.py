"""Visits by inactivity on rows made up for the tests."""

import datetime as dt
import random

from starloom.operators import visits

EVENTS = "user_pseudo_id string, ga_session_id long, event_name string, event_timestamp_utc timestamp"


def test_visits_equal_a_walk_through_each_client(spark):
    pick, start = random.Random(4), dt.datetime(2025, 1, 1, 22)
    rows, expected = [], []
    for client in ("a", "b", ""):
        time, before, number = start, None, 0
        for _ in range(150):
            time += dt.timedelta(seconds=pick.choice([0, 1, 600, 1799, 1800, 1801, 7200]))
            rows.append((client, pick.choice([None, 1, 2]), pick.choice(["page_view", "scroll"]), time))
            if before is None or time - before > dt.timedelta(minutes=30):
                number += 1
                expected.append([client, number, time, time, []])
            expected[-1][3] = before = time
            expected[-1][4].append(rows[-1])
    lone = [(None, 1, "page_view", start)]
    found = visits.sessions_by_inactivity(spark.createDataFrame(rows + lone, EVENTS)).collect()
    assert sorted(map(tuple, found)) == sorted(
        (client, number, first, last, len(own), sum(row[2] == "page_view" for row in own),
         sum(row[1] is None for row in own), len({row[1] for row in own} - {None}))
        for client, number, first, last, own in expected)
