"""Full builds: refreshing in place leaves nothing of an earlier build, and
settings reach the tables."""

import datetime as dt
from dataclasses import replace

import pytest

from starloom.config import DEFAULT
from starloom.operators.staging import stage_events
from starloom.plans import warehouse
from tests.rows import event, frame, golden_events


def _contents(tables):
    return {name: sorted(map(str, table.collect())) for name, table in tables.items()}


@pytest.fixture(scope="module")
def raw(spark):
    sign_up = event("u3", "sign_up", "2021-02-20 10:00:00", 7)
    lead = event("u3", "generate_lead", "2021-02-20 10:01:00", 7)
    return frame(spark, [*golden_events(), sign_up, lead])


def test_a_refresh_in_place_equals_one_into_an_empty_place(spark, raw, tmp_path):
    settings = replace(DEFAULT, start_date="20210201", conversion_events=("sign_up",))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        warehouse.build_tables(spark, raw, str(tmp_path / "used"))
        report = {row.table_name: row for row in warehouse.full_refresh(spark, raw, str(tmp_path / "used"), settings).collect()}
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    february = raw.where("table_suffix >= '20210201'")
    built = warehouse.build_tables(spark, february, str(tmp_path / "empty"), settings)
    fresh = _contents(built)
    refreshed = {name: spark.read.schema(table.schema).parquet(str(tmp_path / "used" / name)).select(*table.columns)
                 for name, table in built.items()}
    assert _contents(refreshed) == fresh and not fresh["fact_order"]
    assert {name: row.table_rows for name, row in report.items()} == {name: len(rows) for name, rows in fresh.items()}
    assert report["fact_event"].conversions == report["fact_sessions"].conversions == 1
    assert report["dim_geo"].conversions is None and report["fact_event"].table_rows == 3
