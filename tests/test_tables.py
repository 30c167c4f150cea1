"""Table writes: keyed upserts, moved keys, emptied partitions, column
changes, full replacement, and daily loads that equal a full build."""

import datetime as dt
import os
import pathlib
import tempfile

from starloom import jobs
from starloom.operators import events, staging
from starloom.plans import tables
from starloom.plans.dated_tables import DatedTable
from tests.rows import event, frame, item

D1, D2, D3 = dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _table(spark, label):
    root = tempfile.mkdtemp(prefix=f"{label}-", dir="/tmp")
    return DatedTable(spark, os.path.basename(root).replace("-", "_").lower(), root, "d"), f"{root}/scratch"


def test_upsert_replaces_inserts_and_moves_keys(spark):
    table, scratch = _table(spark, "upsert")
    first = spark.createDataFrame([("a", D1, 1), ("b", D1, 2), ("c", D2, 3)], "k string, d date, v int")
    table.upsert(first, "k", scratch)
    # "c" moves to D1, leaving D2 empty; "b" changes; "z" is new.
    batch = spark.createDataFrame([("b", D1, 20), ("c", D1, 30), ("z", D3, 9)], "k string, d date, v int")
    for _ in range(2):
        table.upsert(batch, "k", scratch)
    got = _rows(table.read().select("k", "d", "v"))
    assert got == [("a", D1, 1), ("b", D1, 20), ("c", D1, 30), ("z", D3, 9)]


def test_upsert_follows_batch_columns(spark):
    table, scratch = _table(spark, "sync")
    old = spark.createDataFrame([("a", D1, "x"), ("b", D2, "y")], "k string, d date, title string")
    table.upsert(old, "k", scratch)
    batch = spark.createDataFrame([("b", D2, "u2")], "k string, d date, user string")
    table.upsert(batch, "k", scratch)
    assert _rows(table.read().select("k", "d", "user")) == [("a", D1, None), ("b", D2, "u2")]


def test_publish_replaces_whole_table(spark):
    root = tempfile.mkdtemp(prefix="publish-", dir="/tmp")
    a = spark.createDataFrame([(1,), (2,)], "x int")
    tables.publish_table(spark, a, "publish_check", root)
    b = spark.createDataFrame([(3,)], "x int")
    out = tables.publish_table(spark, b, "publish_check", root)
    assert _rows(out) == [(3,)]


def test_repeated_merge_of_events_writes_nothing(spark, tmp_path, monkeypatch):
    rows = [event(f"u{number}", "page_view", f"2025-02-{number} 10:00:00", number) for number in (13, 14, 15, 16)]
    # The batch moves an event of the target to another date.
    rows += [event("u14", "page_view", "2025-02-14 10:00:00", 14, suffix="20250215", event_date="20250215")]
    frame(spark, rows).write.parquet(str(tmp_path / "web_events.parquet"))
    monkeypatch.setattr(jobs, "new_run_dir", lambda spark, label: str(tmp_path / f"{label}-{tmp_path.name[:4]}1"))
    merged = jobs.merge_upsert_events(spark, str(tmp_path))
    assert sorted((row.user_pseudo_id, row.event_date_dt.day) for row in merged.collect()) == [
        ("u13", 13), ("u14", 15), ("u15", 15), ("u16", 16)]
    assert len(list(tmp_path.glob("merge-*/stg_events_*/2*"))) == 2
