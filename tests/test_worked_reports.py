"""Reports over one small table made up for the test, against results worked out by hand.

It has a tie in arrivals, a response of exactly 300 s, times that run
backwards, spellings of one address, and rows without most values.
"""

import datetime as dt

import pytest

from helpers import staging_rows, ts
from sirenflow.plans import analytics


def at(time):
    return ts("2025-11-01T" + time)


@pytest.fixture(scope="module")
def rows(spark):
    unit = dict(supervisor_district="1", station_area="01", data_loaded_at=ts("2025-11-03T23:00"), _loaded_at=ts("2025-11-05"))
    return staging_rows(spark, [
        dict(unit, id="a1", incident_number="I1", incident_date=at("00:00"), address=" 5  Main st", battalion="B1", city="SF",
             alarm_dttm=at("10:00"), arrival_dttm=at("10:05"), close_dttm=at("11:00")),
        dict(unit, id="a2", incident_number="I1", incident_date=at("00:00"), address="5 MAIN ST", battalion="B2", city="sf ",
             alarm_dttm=at("09:59"), arrival_dttm=at("10:05"), close_dttm=at("10:59")),
        dict(unit, id="b1", incident_number="I2", incident_date=at("00:00"), address="5 main st", battalion="B1", city="SF",
             alarm_dttm=at("10:00"), arrival_dttm=at("10:05:01")),
        dict(unit, id="c1", incident_number="I3", battalion="B1", station_area=None),
        dict(unit, id="d1", incident_number="I4", incident_date=ts("2025-11-02"), address="  ", city="Oak",
             alarm_dttm=at("10:00"), arrival_dttm=at("09:59"), close_dttm=at("09:59:30"))]).cache()


def found(df):
    return {tuple(float(v) if hasattr(v, "as_tuple") else v for v in r) for r in df.collect()}


def test_first_unit_on_scene(rows):
    assert found(analytics.first_arriving_unit(rows)) == {
        ("I1", "a1", at("10:05"), at("09:59"), 360.0), ("I2", "b1", at("10:05:01"), at("10:00"), 301.0),
        ("I4", "d1", at("09:59"), at("10:00"), -60.0)}


def test_incidents_with_several_units(rows):
    assert found(analytics.multi_unit_incidents(rows)) == {("I1", 2, 2, at("09:59"), at("10:05"), at("10:05"), 0.0)}


def test_addresses_with_most_incidents(rows):
    assert found(analytics.repeat_address_top(rows)) == {(1, "5 MAIN ST", 2, 3)}


def test_workload_of_station_areas(rows):
    assert found(analytics.station_area_workload(rows)) == {("01", 4, 3, 2.0, 60.0, 1), (None, 1, 1, 0.0, None, 0)}


def test_longest_responses(rows):
    assert found(analytics.longest_incidents_per_district(rows, top=2)) == {
        ("1", 1, "a1", "I1", 3600.0), ("1", 2, "a2", "I1", 3600.0)}


def test_days_until_publication(rows):
    assert found(analytics.publication_lag_profile(rows)) == {(2, 3, 75.0, 4), (1, 1, 25.0, 3)}


def test_days_of_the_whole_city(rows):
    assert found(analytics.daily_citywide_summary(rows)) == {
        (dt.date(2025, 11, 1), 3, 2, 320.33, 66.67), (dt.date(2025, 11, 2), 1, 1, -60.0, 0.0)}


def test_spellings_of_one_value(rows):
    got = analytics.text_variant_report(rows).collect()
    assert [(r.column_name, r.variants, r.rows) for r in got] == [("city", ["SF", "sf "], 3)]
