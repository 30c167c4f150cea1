"""Shards loaded one at a time give the same staging table as all at once."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starloom.operators.staging import STAGED_EVENT_COLUMNS, stage_events
from starloom.streaming.intraday import run_intraday_ingest, stage_intraday
from tests.rows import event, frame

DAYS = ["20250110", "20250111", "20250112", "20250113"]


def _exports():
    """Events in their own or later shards, copies of them in other shards and
    under other dates, and intraday copies; all made up for the test."""
    pick, rows = random.Random(4), []
    for number in range(120):
        day = pick.randrange(len(DAYS))
        time = f"2025-01-{10 + day} {pick.randrange(24):02}:00:00"
        for _ in range(pick.choice([1, 1, 1, 2, 3])):
            suffix = pick.choice(DAYS[day:])
            date = DAYS[day] if pick.random() < 0.7 else pick.choice(DAYS)
            kind = "intraday_" if pick.random() < 0.4 else ""
            rows.append(event(f"u{number}", "page_view", time, 1, suffix=kind + suffix, event_date=date))
    return [row for row in rows if row["table_suffix"] != "20250113"]


def _rows(df):
    return sorted(tuple(row) for row in df.select("event_id", "event_date_dt", "table_suffix").collect())


def _expected(spark, raw):
    """All loaded shards at once: daily events, then other intraday ones of dates without a daily shard."""
    daily = stage_events(raw.where(~F.col("table_suffix").startswith("intraday")))
    full = [row[0] for row in daily.select(F.to_date("table_suffix", "yyyyMMdd")).distinct().collect()]
    others = stage_intraday(raw).join(daily, "event_id", "left_anti").where(~F.col("event_date_dt").isin(full))
    return _rows(daily.unionByName(others.select(*daily.columns)))


def test_waiting_files_share_a_batch(spark, tmp_path):
    for number in range(3):
        day = event(f"u{number}", "page_view", "2025-01-10 10:00:00", 1, suffix="intraday_20250110")
        frame(spark, [day]).coalesce(1).write.mode("append").parquet(str(tmp_path / "export"))
    batches = []
    run_intraday_ingest(
        spark, str(tmp_path / "export"), lambda batch, batch_id: batches.append(batch.count()), str(tmp_path / "checkpoint"))
    assert batches == [3]
