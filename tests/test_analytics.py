"""Analytics without a SQL statement, checked against plain-Python versions."""

import datetime as dt
import json
import math
import re
from collections import defaultdict

import duckdb
import pytest

from sirenflow import queries


@pytest.fixture(scope="module")
def stg(sf001):
    con = duckdb.connect()
    cols = ("id, incident_number, incident_date, alarm_dttm, arrival_dttm, close_dttm, address, "
            "supervisor_district, battalion, point")
    return [dict(zip([c.strip() for c in cols.split(",")], r))
            for r in con.sql(f"select {cols} from '{sf001}/stg_incidents.parquet'").fetchall()]


def _key(address):
    if address is None:
        return None
    k = re.sub(r"\s+", " ", address.strip()).upper()
    return k or None


def _first_alarm_per_key(stg):
    first = {}
    for r in stg:
        k = _key(r["address"])
        if k is None or r["alarm_dttm"] is None:
            continue
        cur = first.get((k, r["incident_number"]))
        if cur is None or r["alarm_dttm"] < cur:
            first[(k, r["incident_number"])] = r["alarm_dttm"]
    by_key = defaultdict(list)
    for (k, inc), t in first.items():
        by_key[k].append((t, inc))
    return {k: sorted(v) for k, v in by_key.items()}


def test_address_incident_chains(spark, sf001, stg):
    expected = set()
    for k, events in _first_alarm_per_key(stg).items():
        chain = [events[0]]
        for ev in events[1:] + [None]:
            if ev is not None and ev[0] - chain[-1][0] <= dt.timedelta(hours=24):
                chain.append(ev)
                continue
            if len(chain) >= 3:
                expected.add((k, chain[0][0], chain[-1][0], len(chain)))
            if ev is not None:
                chain = [ev]
    got = {tuple(r) for r in queries.address_incident_chains(spark, sf001).collect()}
    assert got == expected


def test_near_duplicate_incidents(spark, sf001, stg):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for events in _first_alarm_per_key(stg).values():
        for a, b in zip(events, events[1:]):
            if b[0] - a[0] <= dt.timedelta(seconds=600):
                ra, rb = find(a[1]), find(b[1])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for x in list(parent):
        groups[find(x)].add(x)
    expected = {(x, min(g), len(g)) for g in groups.values() if len(g) >= 2 for x in g}
    got = {tuple(r) for r in queries.near_duplicate_incidents(spark, sf001).collect()}
    assert got == expected


def test_response_anomaly_days(spark, sf001, stg):
    sums = defaultdict(lambda: [0, 0])
    for r in stg:
        if r["incident_date"] is None or r["supervisor_district"] is None:
            continue
        if r["arrival_dttm"] is None or r["alarm_dttm"] is None:
            continue
        us = (r["arrival_dttm"] - r["alarm_dttm"]) // dt.timedelta(microseconds=1)
        s = sums[(r["supervisor_district"], r["incident_date"].date())]
        s[0] += us
        s[1] += 1
    means = {k: v[0] / v[1] / 1e6 for k, v in sums.items()}
    expected = {}
    for (d, day), m in means.items():
        base = [means[(d, day - dt.timedelta(days=i))] for i in range(1, 29) if (d, day - dt.timedelta(days=i)) in means]
        if len(base) < 14:
            continue
        mu = sum(base) / len(base)
        sd = math.sqrt(sum((b - mu) ** 2 for b in base) / len(base))
        if m > mu + 3 * sd:
            expected[(d, day)] = (m, mu, sd, len(base))
    got = {(r.supervisor_district, r.day): (r.day_mean, r.baseline_mean, r.baseline_std, r.baseline_days)
           for r in queries.response_anomaly_days(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k][3] == v[3]
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(got[k][:3], v[:3]))


def test_point_parse_matches_stored_text(spark, sf001):
    rows = queries.point_parse(spark, sf001).collect()
    con = duckdb.connect()
    raw = dict(con.sql(f"select id, point from '{sf001}/raw_incidents.parquet'").fetchall())
    pat = re.compile(r"^\{'type': 'Point', 'coordinates': \[([^\]]*)\]\}$")
    for r in rows:
        text = raw[r.id]
        if text is None:
            assert r.kind == "none"
            continue
        m = pat.match(text.strip())
        assert r.kind == ("point" if m else "other")
        if m:
            parts = [p.strip() for p in m.group(1).split(",")]
            if len(parts) >= 2 and parts[1]:
                assert (r.lon, r.lat) == (float(parts[0]), float(parts[1]))


def _landed(sf):
    con = duckdb.connect()
    pages = con.sql(f"select distinct extract_id, page_no, status, body from '{sf}/api_pages.parquet'").fetchall()
    recs = []
    for e, p, s, b in pages:
        if s == 200:
            for i, rec in enumerate(json.loads(b)):
                recs.append((e, p, i, rec))
    return recs


def test_landed_records_parse_equal(spark, sf001):
    expected = {(e, p, i): rec for e, p, i, rec in _landed(sf001)}
    got = {(r.extract_id, r.page_no, r.pos): json.loads(r.record)
           for r in queries.landed_page_records(spark, sf001).collect()}
    assert got == expected


def test_unknown_fields_report(spark, sf001):
    from sirenflow.schema import RECORD_FIELDS

    def kind(v):
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, (int, float)):
            return "number"
        return {str: "string", dict: "object", list: "array"}[type(v)]

    counts, runs = defaultdict(int), defaultdict(set)
    for e, _, _, rec in _landed(sf001):
        for f, v in rec.items():
            if f not in RECORD_FIELDS:
                counts[(f, kind(v))] += 1
                runs[(f, kind(v))].add(e)
    got = {(r.field, r.json_type): (r.records, r.runs) for r in queries.unknown_fields_report(spark, sf001).collect()}
    assert got == {k: (n, len(runs[k])) for k, n in counts.items()}


def test_page_overlap_duplicates(spark, sf001):
    seen = defaultdict(list)
    for e, p, _, rec in _landed(sf001):
        if isinstance(rec.get("id"), str):
            seen[(e, rec["id"])].append((p, json.dumps(rec, sort_keys=True)))
    expected = {(e, i, len(v), len({p for p, _ in v}), len({t for _, t in v}) == 1)
                for (e, i), v in seen.items() if len(v) > 1}
    assert {tuple(r) for r in queries.page_overlap_duplicates(spark, sf001).collect()} == expected


def test_paged_scan_runs(spark, sf001):
    got = {r.extract_id: (r.status, r.pages, r.records, r.first_error_status)
           for r in queries.paged_scan_runs(spark, sf001).collect()}
    assert got[1][0] == "complete" and got[2][0] == "failed" and got[2][3] == 429
    assert sum(v[2] for v in got.values()) == len(_landed(sf001))


def test_staging_reconciliation_statuses(spark, sf001):
    rows = queries.staging_reconciliation(spark, sf001).collect()
    assert {r.status for r in rows} <= {"missing_in_staging", "missing_in_raw", "stale"}
    for r in rows:
        assert (len(r.changed_columns) > 0) == (r.status == "stale")
        assert "id" not in r.changed_columns


def test_column_profile(spark, sf001):
    con = duckdb.connect()
    got = {r.column_name: r for r in queries.column_profile(spark, sf001).collect()}
    assert len(got) == 16
    n, nulls, distinct = con.sql(
        f"select count(*), count(*) - count(battalion), count(distinct battalion) "
        f"from '{sf001}/raw_incidents.parquet'").fetchall()[0]
    assert (got["battalion"].null_count, got["battalion"].distinct_count) == (nulls, distinct)
    lo = con.sql(f"select min(alarm_dttm) from '{sf001}/raw_incidents.parquet'").fetchall()[0][0]
    assert dt.datetime.fromisoformat(got["alarm_dttm"].min_value) == lo
    assert not got["alarm_dttm"].min_value.endswith("0") or "." not in got["alarm_dttm"].min_value
