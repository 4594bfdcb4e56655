"""Sketches, sampling and learned models within their stated bounds."""

import math
from collections import Counter

import duckdb

from sirenflow import queries


def test_approx_distinct_within_bounds(spark, sf001):
    con = duckdb.connect()
    exact = dict(((d, m), n) for d, m, n in con.sql(
        f"select supervisor_district, date_trunc('month', incident_date)::DATE, count(distinct incident_number) "
        f"from '{sf001}/stg_incidents.parquet' where incident_date is not null and supervisor_district is not null "
        f"group by 1, 2").fetchall())
    got = {(r.supervisor_district, r.month): r.approx_incidents
           for r in queries.approx_distinct_incidents(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, sf001):
    con = duckdb.connect()
    vals = {}
    for b, us in con.sql(f"select battalion, epoch_us(arrival_dttm) - epoch_us(alarm_dttm) from "
                         f"'{sf001}/stg_incidents.parquet' where battalion is not null and "
                         f"arrival_dttm is not null and alarm_dttm is not null").fetchall():
        vals.setdefault(b, []).append(us / 1e6)
    for r in queries.approx_response_quantiles(spark, sf001).collect():
        v = sorted(vals[r.battalion])
        assert r.n == len(v)
        for q, got in ((0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)):
            target = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(v) + 1e-9


def test_heavy_hitters(spark, sf001):
    con = duckdb.connect()
    counts = dict(con.sql(
        f"with k as (select upper(regexp_replace(regexp_replace(address, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) a "
        f"from '{sf001}/stg_incidents.parquet' where address is not null) "
        f"select a, count(*) from k where a <> '' group by 1").fetchall())
    n = sum(counts.values())
    got = {r.address_key: r.approx_units for r in queries.heavy_hitter_addresses(spark, sf001).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.009 * n and abs(got[k] - counts[k]) <= 0.001 * n for k in got)


def test_stratified_sample(spark, sf001):
    first = queries.stratified_incident_sample(spark, sf001)
    second = queries.stratified_incident_sample(spark, sf001)
    a = sorted(r.id for r in first.collect())
    assert a == sorted(r.id for r in second.collect()) and len(a) == len(set(a))
    con = duckdb.connect()
    sizes = dict(con.sql(f"select supervisor_district, count(*) from '{sf001}/stg_incidents.parquet' "
                         f"group by 1").fetchall())
    picked = Counter(r.supervisor_district for r in first.collect())
    for d, n in sizes.items():
        assert abs(picked.get(d, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 2


def test_classifier_beats_nothing_worse_than_baseline(spark, sf001):
    m = {r.metric: r.value for r in queries.delayed_response_classifier(spark, sf001).collect()}
    assert m["holdout_rows"] > 0
    assert 0.0 <= m["auc"] <= 1.0
    assert m["accuracy"] >= m["majority_baseline_accuracy"] - 0.05


def test_hotspots_cover_all_points(spark, sf001):
    hot = queries.incident_hotspot_clusters(spark, sf001).collect()
    parsed = queries.point_parse(spark, sf001.replace("sf0.01", "sf0.01"))
    assert len(hot) == 8
    staged_points = queries.point_grid_density(spark, sf001).agg({"units": "sum"}).collect()[0][0]
    assert sum(h.units for h in hot) == staged_points
    assert parsed.count() > 0


def test_forecast_shape(spark, sf001):
    rows = queries.daily_volume_forecast(spark, sf001).collect()
    days = sorted({r.day for r in rows})
    assert len(days) == 14
    assert all(r.forecast_units >= 0 for r in rows)
