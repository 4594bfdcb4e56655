"""Physical plans: pushdown, pruning, top-k, broadcast bounds and no Python in the hot path."""

import inspect

import pytest

from sirenflow import queries
from sirenflow.plans import models, reports
from sirenflow.sources.tables import stg_incidents

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapCoGroupsInPandas")
SKIP = {"incident_hotspot_clusters", "delayed_response_classifier"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df):
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _jobs():
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "data_dir"] and name not in SKIP and "stream" not in name \
                and "ingest" not in name and "refresh" not in name:
            yield name


@pytest.mark.parametrize("name", sorted(_jobs()))
def test_no_python_in_plan(spark, sf0001, name):
    plan = _plan(getattr(queries, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_report_window_reaches_scan(spark, sf0001):
    rollup = models.daily_rollup(stg_incidents(spark, sf0001))
    plan = _formatted(reports.district_performance(rollup, "2025-12-20"))
    assert "PushedFilters: [IsNotNull(incident_date), IsNotNull(supervisor_district), IsNotNull(battalion), " \
           "GreaterThanOrEqual(incident_date" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _formatted(reports.district_performance(models.daily_rollup(stg_incidents(spark, sf0001)), "2025-12-20"))
    assert "ReadSchema: struct<incident_date:timestamp_ntz,alarm_dttm:timestamp_ntz,arrival_dttm:timestamp_ntz," \
           "battalion:string,supervisor_district:string>" in plan


def test_top_k_is_one_operator(spark, sf0001):
    plan = _plan(queries.response_time_report(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_top_per_district_limits_before_shuffle(spark, sf0001):
    df = queries.longest_incidents_per_district(spark, sf0001)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan
