"""Ingest against a row-at-a-time model, strict mode, and stream equals batch."""

import datetime as dt
import json
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from sirenflow import queries
from sirenflow.plans import ingest as ingest_plan
from sirenflow.schema import RECORD_FIELDS, TEXT_FIELDS, TIME_FIELDS
from sirenflow.warehouse import Warehouse

TS = re.compile(r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?$")


def _ts(v):
    if not isinstance(v, str) or not TS.match(v):
        return None
    try:
        base, _, frac = v.partition(".")
        out = dt.datetime.fromisoformat(base)
        return out.replace(microsecond=int((frac + "000000")[:6])) if frac else out
    except ValueError:
        return None


def _num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _point(p):
    if not isinstance(p, dict) or not p:
        return None
    c = p.get("coordinates")
    if isinstance(p.get("type"), str) and isinstance(c, list) and all(_num(v) for v in c):
        return "{'type': '%s', 'coordinates': [%s]}" % (p["type"], ", ".join(repr(float(v)) for v in c))
    return json.dumps(p, separators=(",", ":"), ensure_ascii=False)


def model_validate(rec, required=("incident_number", "id", "data_loaded_at")):
    """A plain-Python statement of the validation rules."""
    errs, out = [], {}
    for f in RECORD_FIELDS:
        present, v = f in rec, rec.get(f)
        if f in TEXT_FIELDS:
            bad = present and v is not None and not isinstance(v, str)
            out[f] = v if isinstance(v, str) else None
        elif f in TIME_FIELDS:
            out[f] = _ts(v)
            bad = present and v is not None and out[f] is None
        else:
            bad = present and v is not None and not isinstance(v, dict)
            out[f] = _point(v) if isinstance(v, dict) else None
        if f in required and v is None:
            bad = True
        if bad:
            errs.append(f)
    return errs, out


def _pages(data_dir):
    con = duckdb.connect()
    return con.sql(f"select distinct extract_id, page_no, status, body from '{data_dir}/api_pages.parquet' "
                   "order by extract_id, page_no").fetchall(), con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validate_matches_model(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    pages, _ = _pages(data_dir)
    expected = {}
    for eid, pno, status, body in pages:
        if status != 200:
            continue
        for i, rec in enumerate(json.loads(body)):
            expected[(eid, pno, i)] = model_validate(rec if isinstance(rec, dict) else {})
    got = {(r.extract_id, r.page_no, r.pos): r for r in queries.validate_records(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for key, (errs, out) in expected.items():
        row = got[key]
        assert list(row.errors) == errs, key
        assert all(row[f] == out[f] for f in RECORD_FIELDS), key


def model_ingest(data_dir):
    """The ingest stated row by row: runs in start order, records in page order."""
    pages, con = _pages(data_dir)
    runs = con.sql(f"select extract_id from '{data_dir}/extract_runs.parquet' order by started_at, extract_id").fetchall()
    cols = RECORD_FIELDS + ["_loaded_at"]
    raw = {}
    for r in con.sql(f"select {', '.join(cols)} from '{data_dir}/raw_incidents.parquet'").fetchall():
        raw[r[1]] = dict(zip(cols, r))
    received = set()
    for (eid,) in runs:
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
            if errs:
                continue
            if out["id"] in raw:
                raw[out["id"]]["data_loaded_at"] = out["data_loaded_at"]
            else:
                raw[out["id"]] = {**out, "_loaded_at": None}
            received.add(out["id"])
    return raw, received


def _check_against_model(rows, raw, received):
    got = {r.id: r for r in rows}
    assert set(got) == set(raw)
    stamps = {got[i]._loaded_at for i in received}
    assert len(stamps) >= 1 and all(s is not None for s in stamps)
    for i, row in raw.items():
        assert all(got[i][c] == row[c] for c in RECORD_FIELDS), i
        if i not in received:
            assert got[i]._loaded_at == row["_loaded_at"]
    return got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_model(spark, data_root, scale):
    raw, received = model_ingest(f"{data_root}/{scale}")
    got = _check_against_model(queries.ingest_incidents(spark, f"{data_root}/{scale}").collect(), raw, received)
    old_max = max(r["_loaded_at"] for r in raw.values() if r["_loaded_at"] is not None)
    assert all(got[i]._loaded_at > old_max for i in received)


def test_strict_ingest_writes_nothing(spark, sf0001):
    from sirenflow.sources.tables import api_pages, extract_runs
    wh = Warehouse.scratch(spark)
    with pytest.raises(ingest_plan.InvalidRecordsError):
        ingest_plan.ingest(wh, api_pages(spark, sf0001), extract_runs(spark, sf0001), strict=True)
    assert wh.read("raw", "fire_incidents").count() == 0
    assert not wh.exists("raw", "rejected_records")


def test_stream_equals_batch(spark, sf0001):
    raw, received = model_ingest(sf0001)
    _check_against_model(queries.ingest_stream(spark, sf0001).collect(), raw, received)


def test_restart_equals_uninterrupted(spark, sf0001):
    raw, received = model_ingest(sf0001)
    _check_against_model(queries.ingest_restart(spark, sf0001).collect(), raw, received)


def test_rejected_and_valid_partition_records(spark, sf001):
    v = ingest_plan.validated_records(queries.api_pages(spark, sf001), queries.extract_runs(spark, sf001))
    rejected = queries.rejected_records(spark, sf001)
    assert rejected.count() == v.where(~F.col("valid")).count()
    assert rejected.where(F.size("errors") == 0).count() == 0


def test_bulk_load_roundtrip_keeps_times(spark, sf0001):
    out = queries.bulk_load_roundtrip(spark, sf0001)
    v = ingest_plan.validated_records(queries.api_pages(spark, sf0001), queries.extract_runs(spark, sf0001))
    valid = v.where("valid").select("extract_id", "page_no", "pos", *RECORD_FIELDS)
    assert out.drop("_loaded_at").exceptAll(valid).count() == 0
    assert valid.exceptAll(out.drop("_loaded_at")).count() == 0
