"""Registered jobs checked against plain-Python versions over the sf0.01 tables."""

import datetime as dt
import json

import duckdb
from pyspark.sql import functions as F

from sirenflow import queries
from sirenflow.plans import models
from sirenflow.schema import RAW_COLUMNS
from tests.helpers import normalize
from tests.test_ingest import model_validate


def _rows(sql):
    con = duckdb.connect()
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def test_upsert_first_payload(spark, sf001):
    cut = dt.datetime(2025, 12, 1)
    raw = _rows(f"select {', '.join(RAW_COLUMNS)} from '{sf001}/raw_incidents.parquet'")
    stg = _rows(f"select {', '.join(RAW_COLUMNS)} from '{sf001}/stg_incidents.parquet'")
    table = {r["id"]: dict(r) for r in raw if r["_loaded_at"] < cut}
    batch = sorted([(r["_loaded_at"], 0, r["id"], r) for r in stg if r["_loaded_at"] >= cut]
                   + [(r["_loaded_at"], 1, r["id"], r) for r in raw if r["_loaded_at"] >= cut],
                   key=lambda t: t[:3])
    stamp = dt.datetime(2026, 1, 1)
    for _, _, i, r in batch:
        if i in table:
            table[i]["data_loaded_at"] = r["data_loaded_at"]
        else:
            table[i] = dict(r)
        table[i]["_loaded_at"] = stamp
    got = {r.id: r.asDict() for r in queries.upsert_first_payload(spark, sf001).collect()}
    assert got == table


def test_extract_freshness(spark, sf001):
    con = duckdb.connect()
    runs = {e: (s, since) for e, s, since in con.sql(
        f"select extract_id, started_at, since_ts from '{sf001}/extract_runs.parquet'").fetchall()}
    pages = con.sql(f"select distinct extract_id, page_no, status, body from '{sf001}/api_pages.parquet' "
                    f"order by extract_id, page_no").fetchall()
    expected = {}
    for eid in {p[0] for p in pages}:
        recs = []
        for e, _, status, body in pages:
            if e != eid:
                continue
            if status != 200 or json.loads(body) == []:
                break
            recs.extend(json.loads(body))
        outs = [model_validate(r)[1] for r in recs]
        alarms = [o["alarm_dttm"] for o in outs if o["alarm_dttm"] is not None]
        loads = [o["data_loaded_at"] for o in outs if o["data_loaded_at"] is not None]
        newest = max(alarms) if alarms else None
        lag = None if newest is None else (runs[eid][0] - newest) // dt.timedelta(seconds=1)
        expected[eid] = (newest, max(loads) if loads else None, lag,
                         sum(1 for o in outs if o["incident_date"] is not None and o["incident_date"] < runs[eid][1]),
                         sum(1 for o in outs if o["incident_date"] is None))
    got = {r.extract_id: tuple(r)[1:] for r in queries.extract_freshness(spark, sf001).collect()}
    assert got == expected


def test_point_wkt_over_pages(spark, sf001):
    con = duckdb.connect()
    expected = {}
    for e, p, body in con.sql(f"select distinct extract_id, page_no, body from '{sf001}/api_pages.parquet' "
                              f"where status = 200").fetchall():
        for i, rec in enumerate(json.loads(body)):
            pt = rec.get("point")
            if not isinstance(pt, dict):
                continue
            c = pt.get("coordinates")
            ok = isinstance(c, list) and len(c) >= 2 and all(
                isinstance(v, (int, float)) and not isinstance(v, bool) for v in c[:2])
            expected[(e, p, i)] = ((float(c[0]), float(c[1]), f"POINT({float(c[0])!r} {float(c[1])!r})")
                                   if ok else (None, None, None))
    got = {(r.extract_id, r.page_no, r.pos): (r.x, r.y, r.wkt) for r in queries.point_wkt(spark, sf001).collect()}
    assert got == expected


def test_published_view_equals_rollup(spark, sf001):
    view = queries.publish_rollup_view(spark, sf001)
    rollup = models.daily_rollup(queries.stg_incidents(spark, sf001))
    assert view.schema == rollup.schema
    assert normalize(view.collect()) == normalize(rollup.collect())
    assert spark.table("fact_incident_aggregations").count() == rollup.count()


def test_clustered_layout_keeps_fact(spark, sf001):
    laid = queries.clustered_fact_layout(spark, sf001)
    fact = queries.incident_fact(spark, sf001)
    assert laid.drop("incident_month").exceptAll(fact).count() == 0
    assert fact.exceptAll(laid.drop("incident_month")).count() == 0
    month = laid.where(F.col("incident_month") == F.lit("2025-11-01").cast("date"))
    assert month.count() == fact.where(F.trunc("incident_date_id", "month") == F.lit("2025-11-01").cast("date")).count()


def test_fact_by_load_law(spark, sf001):
    inc = queries.incident_fact_incremental_by_load(spark, sf001)
    full = queries.incident_fact(spark, sf001)
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0


def test_lookback_filter(spark, sf001):
    rows = queries.lookback_filter(spark, sf001).collect()
    since = dict(duckdb.connect().sql(
        f"select extract_id, since_ts from '{sf001}/extract_runs.parquet'").fetchall())
    assert rows and all(r.incident_date >= since[r.extract_id] for r in rows)
    kept = {(r.extract_id, r.page_no, r.pos) for r in rows}
    for r in queries.validate_records(spark, sf001).collect():
        key = (r.extract_id, r.page_no, r.pos)
        in_window = r.incident_date is not None and r.incident_date >= since[r.extract_id]
        assert (key in kept) == in_window


def _ts_text(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S") + (f".{v.microsecond:06d}" if v.microsecond else "")
    return str(v)


def test_lost_corrections(spark, sf001):
    con = duckdb.connect()
    runs = [e for (e,) in con.sql(f"select extract_id from '{sf001}/extract_runs.parquet' "
                                  f"order by started_at, extract_id").fetchall()]
    pages = con.sql(f"select distinct extract_id, page_no, status, body from '{sf001}/api_pages.parquet' "
                    f"order by extract_id, page_no").fetchall()
    raw = {r["id"]: r for r in _rows(f"select * from '{sf001}/raw_incidents.parquet'")}
    fields = [f for f in RAW_COLUMNS if f not in ("id", "data_loaded_at", "_loaded_at")]
    found = {}
    for eid in runs:
        recs, complete = [], False
        for e, _, status, body in pages:
            if e != eid:
                continue
            if status != 200:
                break
            arr = json.loads(body)
            if arr == []:
                complete = True
                break
            recs.extend(arr)
        if not complete:
            continue
        for rec in recs:
            errs, out = model_validate(rec)
            if errs or out["id"] not in raw:
                continue
            stored = raw[out["id"]]
            for f in fields:
                if out[f] != stored[f]:
                    key = (out["id"], f)
                    n = found.get(key, (None, None, 0))[2]
                    found[key] = (_ts_text(stored[f]), _ts_text(out[f]), n + 1)
    got = {(r.id, r.field): (r.stored_value, r.latest_value, r.times_sent)
           for r in queries.lost_corrections(spark, sf001).collect()}
    assert got == found
