"""Rollup, reports, fact and calendar on hand-computed edge cases."""

# Every record, page body and error page in this file is made up for the tests.

import datetime as dt
from decimal import Decimal

import pytest

from sirenflow.plans import models, reports
from tests.helpers import staging_rows, ts

AS_OF = dt.date(2024, 3, 31)


def _row(i, day, district, battalion, response):
    alarm = None if day is None else ts(day + "T10:00:00")
    base_alarm = alarm or ts("2024-03-30T10:00:00")
    arrival = None if response is None else base_alarm + dt.timedelta(seconds=response)
    return {"id": i, "incident_date": None if day is None else ts(day + "T00:00:00"),
            "alarm_dttm": base_alarm, "arrival_dttm": arrival,
            "supervisor_district": district, "battalion": battalion}


EDGE = [
    _row("a", "2024-03-30", "1", "B1", 120),
    _row("b", "2024-03-30", "1", "B1", 300),
    _row("c", "2024-03-30", "1", "B1", 300.5),
    _row("d", "2024-03-30", "1", "B1", None),
    _row("e", "2024-03-30", "1", "B2", 600),
    _row("f", "2024-03-01", "1", "B1", -30),
    _row("g", "2024-02-29", "1", "B1", 900),
    _row("h", "2024-03-31", "10", "B1", None),
    _row("i", "2024-04-02", "2", "B3", 1.005),
    _row("j", "2024-03-30", None, "B1", 60),
    _row("k", "2024-03-30", "1", None, 60),
    _row("l", None, "1", "B1", 60),
    _row("m", "1999-12-31", "2", "B3", 60),
]


@pytest.fixture(scope="module")
def staging(spark):
    return staging_rows(spark, EDGE)


def test_daily_rollup_edge_cases(staging):
    got = models.daily_rollup(staging).orderBy("incident_date_id", "supervisor_district", "battalion").collect()
    got = [(r.incident_date_id.date().isoformat(), r.supervisor_district, r.battalion, r.total_incidents,
            r.avg_response_time_seconds, r.delayed_responses, r.delayed_response_percentage) for r in got]
    assert got == [
        ("1999-12-31", "2", "B3", 1, Decimal("60.0000000000"), 0, 0.0),
        ("2024-02-29", "1", "B1", 1, Decimal("900.0000000000"), 1, 100.0),
        ("2024-03-01", "1", "B1", 1, Decimal("-30.0000000000"), 0, 0.0),
        ("2024-03-30", "1", "B1", 4, Decimal("240.1666666667"), 1, 25.0),
        ("2024-03-30", "1", "B2", 1, Decimal("600.0000000000"), 1, 100.0),
        ("2024-03-31", "10", "B1", 1, None, 0, 0.0),
        ("2024-04-02", "2", "B3", 1, Decimal("1.0050000000"), 0, 0.0),
    ]


def test_response_time_report_order_and_rounding(staging):
    rollup = models.daily_rollup(staging)
    got = [(r.day.date().isoformat(), r.supervisor_district, r.battalion, r.avg_response_time_seconds,
            r.delayed_response_percentage)
           for r in reports.response_time_report(rollup, AS_OF).collect()]
    assert got == [
        ("2024-04-02", "2", "B3", 1.01, 0.0),
        ("2024-03-31", "10", "B1", None, 0.0),
        ("2024-03-30", "1", "B1", 240.17, 25.0),
        ("2024-03-30", "1", "B2", 600.0, 100.0),
        ("2024-03-01", "1", "B1", -30.0, 0.0),
    ]


def test_district_performance_unweighted_mean(staging):
    rollup = models.daily_rollup(staging)
    got = [tuple(r) for r in reports.district_performance(rollup, AS_OF).collect()]
    assert got == [("1", 6, 3.0, 270.06, 33.33), ("10", 1, 1.0, None, 0.0), ("2", 1, 1.0, 1.01, 0.0)]


def test_response_time_report_limit_is_overall(spark):
    rows = [_row(f"r{i}", "2024-03-30", str(i % 11 + 1), f"B{i % 10}", 100) for i in range(150)]
    rollup = models.daily_rollup(staging_rows(spark, rows))
    assert reports.response_time_report(rollup, AS_OF, limit=100).count() == 100


def test_date_dimension_bounds(spark):
    dates = models.date_dimension(spark, AS_OF)
    assert dates.count() == 8857
    first = dates.orderBy("date_id").first()
    last = dates.orderBy("date_id", ascending=False).first()
    assert (first.date_id, first.day_of_week, first.is_weekend) == (dt.date(2000, 1, 1), 6, True)
    assert (last.date_id, last.day_of_week, last.is_weekend) == (AS_OF, 0, True)
    assert models.date_dimension(spark, "1999-01-01").count() == 0


def test_incident_fact_keeps_unmatched_rows(staging):
    fact = models.incident_fact(staging, AS_OF).collect()
    assert len(fact) == 13
    no_calendar = sorted(r.incident_id for r in fact if r.year is None)
    assert no_calendar == ["i", "l", "m"]
    c = next(r for r in fact if r.incident_id == "c")
    assert c.response_time_seconds == Decimal("300.500000")
    assert (c.year, c.month, c.quarter) == (2024, 1 + 2, 1)


def test_fact_join_broadcasts_calendar(staging):
    plan = models.incident_fact(staging, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
