"""Jobs move only what they need between tasks, on rows made up for the tests."""

import datetime as dt
import re

import pytest

from starloom import jobs
from starloom.functions import params
from starloom.plans import warehouse
from tests.rows import event, frame, golden_events, param


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    frame(spark, golden_events()).write.parquet(f"{folder}/web_events.parquet")
    return str(folder)


def _moved(df):
    """Names of the columns that pass any exchange of the plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    lists = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert lists
    return {name for columns in lists for name in re.findall(r"(\w+)#\d+", columns)}


@pytest.mark.parametrize("job", [jobs.pivot_params, jobs.pivot_event_params, jobs.session_channel_attribution])
def test_parameter_bags_are_read_before_copies_are_sought(spark, exports, job):
    assert not _moved(job(spark, exports)) & {"event_params", "user_properties"}


@pytest.mark.parametrize("job", [jobs.campaign_order_attribution, jobs.acquisition_cohorts])
def test_reports_store_no_copy_of_the_events(spark, exports, job):
    assert all(exports in path for path in job(spark, exports).inputFiles())


def test_filled_slots_keep_keys_and_slots_but_no_values(spark):
    rows = [event("u1", "page_view", "2021-01-26 10:00:00", params=[param("a", "long text"), param("b", int_=7), None, param(None)])]
    found = frame(spark, rows).select(params.filled_slots("event_params").alias("bag")).first().bag
    assert [entry and (entry.key, *entry.value) for entry in found] == [
        ("a", "", None, None, None), ("b", None, 0, None, None), None, (None, None, None, None, None)]


def test_other_events_are_left_out_before_copies_are_sought(spark, exports):
    plan = jobs.fact_pageview(spark, exports)._jdf.queryExecution().optimizedPlan().toString()
    assert "page_view" in plan[plan.rindex("RepartitionByExpression"):]


def test_built_event_table_has_no_parameter_bags(spark, tmp_path):
    built = warehouse.build_tables(spark, frame(spark, golden_events()), str(tmp_path))
    assert not {"event_params", "user_properties"} & set(built["stg_events"].columns)
    assert built["stg_events"].count() == 8
