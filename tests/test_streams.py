"""Live stream results equal the same counts computed in one batch."""

import datetime as dt
import json
from collections import defaultdict

import duckdb

from sirenflow import queries
from tests.test_ingest import model_validate


def _records(data_dir):
    con = duckdb.connect()
    rows = con.sql(f"select distinct extract_id, page_no, status, fetched_at, body from "
                   f"'{data_dir}/api_pages.parquet' where status = 200").fetchall()
    for e, p, _, f, body in rows:
        for i, rec in enumerate(json.loads(body)):
            yield e, p, i, f, rec


def test_first_seen_ids(spark, sf0001):
    first, seen, runs = {}, defaultdict(int), defaultdict(set)
    for e, p, i, f, rec in _records(sf0001):
        rid = rec.get("id")
        if not isinstance(rid, str):
            continue
        seen[rid] += 1
        runs[rid].add(e)
        if rid not in first or (f, p, i) < first[rid][0]:
            first[rid] = ((f, p, i), e, f)
    expected = {(k, v[1], v[2], seen[k], len(runs[k])) for k, v in first.items()}
    got = {tuple(r) for r in queries.stream_first_seen_ids(spark, sf0001).collect()}
    assert got == expected


def _hour_counts(data_dir):
    firsts = {}
    for e, p, i, f, rec in _records(data_dir):
        errs, out = model_validate(rec if isinstance(rec, dict) else {})
        if errs:
            continue
        if out["id"] not in firsts or (f, p, i) < firsts[out["id"]][0]:
            firsts[out["id"]] = ((f, p, i), out)
    counts = defaultdict(lambda: [0, 0])
    for _, out in firsts.values():
        if out["alarm_dttm"] is None or out["supervisor_district"] is None:
            continue
        hour = out["alarm_dttm"].replace(minute=0, second=0, microsecond=0)
        c = counts[(out["supervisor_district"], hour)]
        c[0] += 1
        late = out["arrival_dttm"] is not None and out["arrival_dttm"] - out["alarm_dttm"] > dt.timedelta(seconds=300)
        c[1] += int(late)
    return counts


def test_hourly_volume_and_alerts(spark, sf0001):
    counts = _hour_counts(sf0001)
    got = {(r.supervisor_district, r.window_start): (r.window_end, r.units)
           for r in queries.stream_hourly_district_volume(spark, sf0001).collect()}
    assert got == {k: (k[1] + dt.timedelta(hours=1), v[0]) for k, v in counts.items()}
    alerts = {(r.supervisor_district, r.window_start): (r.units, r.delayed)
              for r in queries.stream_delay_alerts(spark, sf0001).collect()}
    assert alerts == {k: tuple(v) for k, v in counts.items() if v[0] >= 5 and v[1] * 2 > v[0]}


def test_refresh_models_tables_match_queries(spark, sf001):
    got = {r.model: r.row_count for r in queries.refresh_models(spark, sf001).collect()}
    assert got["stg_fire_incidents"] == queries.staging_refresh(spark, sf001).count()
    assert got["dim_date"] == queries.date_dimension(spark, sf001).count()
    assert got["fact_incidents"] == got["stg_fire_incidents"]
    from sirenflow.plans import incremental, models
    staged = incremental.staging_refresh(queries.raw_incidents(spark, sf001), queries.stg_incidents(spark, sf001))
    assert got["fact_incident_aggregations"] == models.daily_rollup(staged).count()
