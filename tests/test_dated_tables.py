"""Tables whose dates are replaced one by one, on small rows made up for the tests."""

import datetime as dt
import uuid

import pytest

from starloom.plans.dated_tables import DatedTable

SCHEMA = "id string, value int, day date"


def _day(number):
    return None if number is None else dt.date(2025, 1, number)


@pytest.fixture
def table(spark, tmp_path):
    return DatedTable(spark, f"events_{uuid.uuid4().hex[:8]}", str(tmp_path), "day", ("id",))


def _frame(spark, *rows):
    return spark.createDataFrame([(key, value, _day(day)) for key, value, day in rows], SCHEMA)


def _rows(table):
    return sorted(tuple(row) for row in table.read().collect())


def test_upsert_replaces_inserts_and_moves_rows(spark, table, tmp_path):
    table.upsert(_frame(spark, ("a", 1, 1), ("b", 2, 1), ("c", 3, 2), ("d", 4, None), ("e", 5, 4)), "id", str(tmp_path))
    batch = _frame(spark, ("b", 20, 3), ("c", 30, 2), ("e", 50, 1), ("f", 6, None))
    expected = sorted([("a", 1, _day(1)), ("b", 20, _day(3)), ("c", 30, _day(2)), ("d", 4, None), ("e", 50, _day(1)), ("f", 6, None)])
    for _ in range(2):
        table.upsert(batch, "id", str(tmp_path))
        assert _rows(table) == expected
    table.upsert(_frame(spark), "id", str(tmp_path))
    assert _rows(table) == expected


def test_a_stopped_load_leaves_whole_dates_and_is_mended_by_repeating_it(spark, table, tmp_path, monkeypatch):
    before = [("a", 1, 1), ("b", 2, 2), ("c", 3, 3), ("d", 4, 3)]
    batch = _frame(spark, ("b", 20, 1), ("c", 30, 2), ("e", 5, 4))
    after = sorted([("a", 1, _day(1)), ("b", 20, _day(1)), ("c", 30, _day(2)), ("d", 4, _day(3)), ("e", 5, _day(4))])
    table.upsert(_frame(spark, *before), "id", str(tmp_path))
    plain_sql = type(spark).sql
    for allowed in range(4):
        table.replace(_frame(spark, *before), {_day(day) for day in range(1, 5)})
        left = [allowed]

        def stopping_sql(self, text, *args, **kwargs):
            if text.startswith("ALTER"):
                if not left[0]:
                    raise KeyboardInterrupt
                left[0] -= 1
            return plain_sql(self, text, *args, **kwargs)

        monkeypatch.setattr(type(spark), "sql", stopping_sql)
        with pytest.raises(KeyboardInterrupt):
            table.upsert(batch, "id", str(tmp_path))
        monkeypatch.setattr(type(spark), "sql", plain_sql)
        found = _rows(table)
        old = sorted((key, value, _day(day)) for key, value, day in before)
        for day in range(1, 5):
            assert [row for row in found if row[2] == _day(day)] in (
                [row for row in old if row[2] == _day(day)], [row for row in after if row[2] == _day(day)])
        assert {row[0] for row in found} >= {"a", "b", "c", "d"}
        table.upsert(batch, "id", str(tmp_path))
        assert _rows(table) == after


def test_a_plain_read_shows_the_last_batch_columns(spark, table, tmp_path):
    table.upsert(_frame(spark, ("a", 1, 1), ("b", 2, 2)), "id", str(tmp_path))
    table.upsert(spark.createDataFrame([("b", "x", _day(2))], "id string, note string, day date"), "id", str(tmp_path))
    assert table.read().columns == ["id", "note", "day"]
    assert sorted(_rows(table), key=str) == [("a", None, _day(1)), ("b", "x", _day(2))]
    # A column that comes back doesn't bring its old values.
    table.upsert(_frame(spark, ("c", 3, 3)), "id", str(tmp_path))
    assert sorted(_rows(table), key=str) == [("a", None, _day(1)), ("b", None, _day(2)), ("c", 3, _day(3))]
    with pytest.raises(ValueError):
        table.upsert(spark.createDataFrame([("c", "3", _day(3))], "id string, value string, day date"), "id", str(tmp_path))


def test_only_changed_dates_are_written_again(spark, table, tmp_path):
    rows = [("a", 1, 1), ("b", 2, 2), ("c", 3, 3)]
    table.upsert(_frame(spark, *rows), "id", str(tmp_path))
    files = lambda: {row.day: row.file for row in table.read().selectExpr("day", "input_file_name() AS file").collect()}
    before = files()
    table.upsert(_frame(spark, *rows[:2], ("c", 30, 3)), "id", str(tmp_path), few_changes=True)
    after = files()
    assert [before[_day(day)] == after[_day(day)] for day in (1, 2, 3)] == [True, True, False]


def test_date_filters_reach_the_catalog(spark, table, tmp_path):
    table.upsert(_frame(spark, ("a", 1, 1), ("b", 2, 2)), "id", str(tmp_path))
    assert len(table.read().where("day = DATE'2025-01-02'").inputFiles()) >= 1
    plan = table.read().where("day = DATE'2025-01-02'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
