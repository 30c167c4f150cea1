"""Snapshot history loaded date by date, on snapshots made up for the test."""

import random

from starloom.operators.snapshots import user_snapshot_history
from starloom.plans.dated_tables import DatedTable
from starloom.plans.snapshot_loads import OPENED, load_snapshots, replay_snapshots

SCHEMA = "pseudo_user_id string, user_id string, snapshot_date string, last_touch_timestamp long"
DAY = 86_400_000_000


def _snapshots():
    pick, rows = random.Random(6), []
    for client in range(40):
        user = None
        for day in range(8):
            if pick.random() < 0.3:
                user = pick.choice([None, "a", "b"])
            # Some snapshots report an activity before that of an earlier one.
            touched = (day - (3 if pick.random() < 0.15 else 0)) * DAY + client * 1000 + pick.randrange(900)
            if pick.random() < 0.8:
                rows += [(f"c{client}", user, f"202501{day + 10}", 1_700_000_000_000_000 + touched)] * pick.choice([1, 1, 2])
    return rows


def _rows(df):
    columns = ("pseudo_user_id", "valid_from", "valid_to", "user_id", "snapshot_date", "is_current")
    return sorted((tuple(row) for row in df.select(*columns).distinct().collect()), key=str)


def test_each_load_equals_one_pass_over_the_snapshots_so_far(spark, tmp_path):
    snapshots = spark.createDataFrame(_snapshots(), SCHEMA).cache()
    history = DatedTable.of_run(spark, "history", f"{tmp_path}/run-apart", OPENED)
    dates = sorted({row[2] for row in _snapshots()})
    for date in [*dates, dates[-1]]:
        load_snapshots(history, snapshots, [date], str(tmp_path))
        assert _rows(history.read()) == _rows(user_snapshot_history(snapshots.where(f"snapshot_date <= '{date}'")))
        assert history.read().count() == len(_rows(history.read()))
    together = DatedTable.of_run(spark, "history", f"{tmp_path}/run-together", OPENED)
    assert _rows(replay_snapshots(together, snapshots, str(tmp_path), loads=2)) == _rows(history.read())


def test_only_changed_dates_are_written(spark, tmp_path):
    rows = [(client, "a", "20250110", 1_736_500_000_000_000 + day * DAY) for day, client in enumerate(["x", "y"])]
    rows += [("x", "a", "20250113", 1_736_800_000_000_000), ("y", "b", "20250113", 1_736_800_000_000_000)]
    snapshots = spark.createDataFrame(rows, SCHEMA)
    history = DatedTable.of_run(spark, "history", f"{tmp_path}/run-dates", OPENED)
    files = lambda: {row[0]: row[1] for row in history.read().where("snapshot_date = '20250110'").selectExpr(
        "pseudo_user_id", "input_file_name()").collect()}
    load_snapshots(history, snapshots, ["20250110"], str(tmp_path))
    before = files()
    load_snapshots(history, snapshots, ["20250113"], str(tmp_path))
    after = files()
    assert before["x"] == after["x"] and before["y"] != after["y"]


def test_no_snapshots(spark, tmp_path):
    history = DatedTable.of_run(spark, "history", f"{tmp_path}/run-none", OPENED)
    assert replay_snapshots(history, spark.createDataFrame([], SCHEMA), str(tmp_path), loads=2).count() == 0
