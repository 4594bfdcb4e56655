"""Versions, withdrawn responses, restated figures and committed units, on rows made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

from helpers import staging_rows, ts
from test_loads import DAY, pages_of, raw_of, record, runs_of

from sirenflow.plans import analytics, history


def test_every_change_and_every_return_is_a_version(spark):
    pages = pages_of(spark, {
        1: [[record("a"), record("a"), record("b", city=None)], 500],
        2: [[record("a", city="X", battalion=None), record("b", data_loaded_at="2025-12-21T00:00:00")], []],
        3: [[record("a"), record("b", city="x "), record("b", zipcode=5), record("A")], []]})
    got = {(r.id, r.version): r for r in history.incident_history(pages).collect()}
    at = lambda run: DAY + dt.timedelta(days=run)
    assert {k: (r.valid_from, r.valid_to, r.changed_fields, r.times_sent, r.city, r.battalion) for k, r in got.items()} == {
        ("a", 1): (at(1), at(2), [], 2, None, "B01"),
        ("a", 2): (at(2), at(3), ["city", "battalion"], 1, "X", None),
        ("a", 3): (at(3), None, ["city", "battalion"], 1, None, "B01"),
        ("b", 1): (at(1), at(3), [], 2, None, "B01"),
        ("b", 2): (at(3), None, ["city"], 1, "x ", "B01"),
        ("A", 1): (at(3), None, [], 1, None, "B01")}


def test_what_the_newest_runs_miss_is_withdrawn(spark):
    # Run 3 never ends, so the newest complete runs are 1 and 2, which began on one day here.
    pages = pages_of(spark, {1: [[record("a"), {"id": "invalid"}], [], [record("late")]], 2: [[record("b")], []],
                             3: [[record("gone")]]})
    runs = spark.createDataFrame(
        [(1, ts("2025-12-20T01:00"), ts("2025-11-20")), (2, ts("2025-12-20T09:00"), ts("2025-11-21")),
         (3, ts("2025-12-21"), ts("2025-11-22"))], "extract_id long, started_at timestamp_ntz, since_ts timestamp_ntz")
    stored = {"a": "2025-12-01", "invalid": "2025-12-01", "b": "2025-12-01", "gone": "2025-11-21", "late": "2027-01-01",
              "old": "2025-11-20T23:00", "B": "2025-12-01"}
    rows = [{"id": k, "incident_date": ts(d), "_loaded_at": ts("2025-12-20T00:59")} for k, d in stored.items()]
    rows += [{"id": "undated", "_loaded_at": ts("2025-12-02")},
             {"id": "new", "incident_date": ts("2025-12-01"), "_loaded_at": ts("2025-12-20T01:00")}]
    got = history.withdrawn_records(pages, runs, raw_of(spark, *rows)).collect()
    assert {r.id for r in got} == {"gone", "late", "B"}
    assert history.withdrawn_records(pages, runs_of(spark, 3), raw_of(spark, *rows)).collect() == []


def test_restated_cells_show_both_sides(spark):
    cell = lambda key, battalion, seconds: {
        "id": key, "incident_date": ts("2025-11-05"), "supervisor_district": "1", "battalion": battalion,
        "alarm_dttm": ts("2025-11-05T10:00"), "arrival_dttm": seconds and ts("2025-11-05T10:00") + dt.timedelta(seconds=seconds)}
    old = staging_rows(spark, [cell("a", "same", 100), cell("b", "slower", 300), cell("c", "gone", 9), cell("d", "null", None)])
    new = staging_rows(spark, [cell("x", "same", 100), cell("b", "slower", 301), cell("e", "new", None), cell("d", "null", None)])
    got = {r.battalion: tuple(r)[3:] for r in history.restated_cells(old, new).collect()}
    assert got == {"slower": ("changed", 1, 1, 300, 301, 0, 1), "gone": ("removed", 1, None, 9, None, 0, None),
                   "new": ("added", None, 1, None, None, None, 0)}


def test_committed_units_equal_a_plain_sweep(spark):
    rng = random.Random(5)
    start = dt.datetime(2025, 11, 1)
    rows = [{"id": "tie1", "battalion": "T", "alarm_dttm": start, "close_dttm": start + dt.timedelta(days=3)},
            {"id": "tie2", "battalion": "T", "alarm_dttm": start + dt.timedelta(days=3), "close_dttm": ts("2025-11-09")},
            {"id": "zero", "battalion": "T", "alarm_dttm": start, "close_dttm": start},
            {"id": "none", "alarm_dttm": start, "close_dttm": ts("2025-11-09")}, {"id": "open", "battalion": "T", "alarm_dttm": start}]
    for k in range(400):
        alarm = start + dt.timedelta(hours=rng.randint(0, 200))
        rows.append({"id": str(k), "battalion": rng.choice("AAB"), "alarm_dttm": alarm,
                     "close_dttm": alarm + dt.timedelta(hours=rng.choice([-2, 0, 1, 2, 5, 60]), microseconds=rng.randint(0, 1))})
    units = defaultdict(list)
    for r in rows:
        if r.get("battalion") and r.get("close_dttm") and r["close_dttm"] > r["alarm_dttm"]:
            units[r["battalion"]].append((r["alarm_dttm"], r["close_dttm"]))
    want = {}
    for battalion, spans in units.items():
        for at, _ in sorted(spans):
            n, peak, _ = want.get((battalion, at.date()), (0, 0, None))
            now = sum(a <= at < b for a, b in spans)
            want[battalion, at.date()] = (n + 1, *((now, at) if now > peak else want[battalion, at.date()][1:]))
    got = {(r.battalion, r.day): (r.alarms, r.peak_units, r.peak_at)
           for r in analytics.peak_committed_units(staging_rows(spark, rows)).collect()}
    assert got == want and got["T", dt.date(2025, 11, 4)] == (1, 1, start + dt.timedelta(days=3))
