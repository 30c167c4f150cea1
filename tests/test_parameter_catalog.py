"""The catalog of parameters on rows made up for the tests."""

import datetime as dt

from starloom.operators import reports

BAG = "array<struct<key:string,value:struct<string_value:string,int_value:long,float_value:double,double_value:double>>>"


def test_each_event_counts_once_per_key(spark):
    day = dt.date(2025, 1, 1)
    text, number, nothing = ("x", None, None, None), (None, 1, None, None), (None, None, None, None)
    staged = spark.createDataFrame([
        ("view", day, [("id", text), ("id", number), None, (None, None)], None),
        ("view", day + dt.timedelta(3), [("id", nothing), ("ID", number)], [("id", text)]),
        ("view", day, [], []),
        ("scroll", day, None, None),
    ], f"event_name string, event_date_dt date, event_params {BAG}, user_properties {BAG}")
    found = {row[:3]: row[3:] for row in map(tuple, reports.parameter_catalog(staged).collect())}
    later = day + dt.timedelta(3)
    assert found == {
        ("event_params", "view", "id"): (2, 2 / 3, 1, 1, 1, 0, 0, day, later),
        ("event_params", "view", "ID"): (1, 1 / 3, 0, 0, 1, 0, 0, later, later),
        ("event_params", "view", None): (1, 1 / 3, 0, 0, 0, 0, 0, day, day),
        ("user_properties", "view", "id"): (1, 1 / 3, 0, 1, 0, 0, 0, later, later),
    }
