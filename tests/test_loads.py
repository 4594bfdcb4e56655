"""Loads into the raw table by month, versions, releases and what follows from them, on rows made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sirenflow.plans import extract, monthly, models, release
from sirenflow.plans.ingest import REJECTED_TABLE, ingest, merge_records, validated_records
from sirenflow.plans.quarantine import replay_quarantine
from sirenflow.schema import RAW_COLUMNS, RAW_SCHEMA, RAW_TABLE
from sirenflow.streaming.ingest_stream import StreamIngest
from sirenflow.streaming.landing import PAGE_SCHEMA
from sirenflow.warehouse import Warehouse
from helpers import normalize, staging_rows, ts

ROLLUP = ("mart", "rollup")
DAY = dt.datetime(2025, 12, 20)


def record(key, date="2025-11-05T00:00:00", **more):
    day = (date or "2025-11-05T")[:11]
    return {"incident_number": f"N{key}", "id": key, "incident_date": date, "alarm_dttm": day + "10:00:00",
            "arrival_dttm": day + "10:06:00", "battalion": "B01", "supervisor_district": "3",
            "data_loaded_at": "2025-12-19T00:00:00", **more}


def pages_of(spark, runs):
    """Pages from {extract_id: [page, ...]}; a page is a list of records or an error status."""
    rows = []
    for run, pages in runs.items():
        for n, page in enumerate(pages):
            status, body = (page, "busy") if isinstance(page, int) else (200, json.dumps(page))
            rows.append((run, n, n * 2, status, DAY + dt.timedelta(days=run, seconds=n), body))
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def runs_of(spark, *ids):
    rows = [(i, DAY + dt.timedelta(days=i, microseconds=5), DAY + dt.timedelta(days=i - 30), 2, "made up") for i in ids]
    return spark.createDataFrame(rows, "extract_id long, started_at timestamp_ntz, since_ts timestamp_ntz, "
                                       "page_limit int, endpoint string")


def raw_of(spark, *rows):
    return staging_rows(spark, list(rows)).select(*RAW_COLUMNS)


@pytest.fixture
def wh(spark):
    return Warehouse.scratch(spark)


def table(wh):
    return {r.id: r for r in wh.read(*RAW_TABLE, schema=RAW_SCHEMA).collect()}


def test_runs_are_loaded_one_after_another_and_all_recorded(spark, wh):
    pages = pages_of(spark, {
        1: [[record("a"), record("b")], [record("a", battalion="B09"), {"id": 5}], []],
        2: [[record("c")], 503],
        3: [[record("b", data_loaded_at="2025-12-22T00:00:00"), record("d", zipcode=94)], [record("e")], [], [record("z")]]})
    monthly.write_by_month(wh, raw_of(spark, {"id": "a", "battalion": "B07"}))
    got = extract.extract_and_load(wh, extract.Landed(pages), runs_of(spark, 3, 1, 2, 4)).collect()
    assert [tuple(r)[3:] for r in got] == [
        ("complete", 3, 4, 1, 1, 1, 2), ("failed", 2, 1, 0, 0, 0, 2), ("complete", 3, 3, 1, 1, 1, 3),
        ("incomplete", 0, 0, 0, 0, 0, 3)]
    assert got[0].since_ts == DAY + dt.timedelta(days=-29)
    rows = {r.id: r for r in spark.table("raw.fire_incidents").collect()}
    assert set(rows) == {"a", "b", "e"} and rows["a"].battalion == "B07"
    assert rows["b"].data_loaded_at == dt.datetime(2025, 12, 22)
    assert rows["a"]._loaded_at < rows["b"]._loaded_at == rows["e"]._loaded_at
    assert wh.read(*extract.LEDGER_TABLE).count() == 4
    assert {tuple(r.errors) for r in wh.read(*REJECTED_TABLE).collect()} == {
        ("incident_number", "id", "data_loaded_at"), ("zipcode",)}


def test_a_run_whose_source_breaks_down_is_recorded_as_failed(spark, wh):
    class Broken:
        def pages(self, run, since):
            raise OSError("no route")
    with pytest.raises(OSError):
        extract.extract_and_load(wh, Broken(), runs_of(spark, 7))
    assert [(r.extract_id, r.status) for r in wh.read(*extract.LEDGER_TABLE).collect()] == [(7, "failed")]


def test_the_api_is_asked_page_by_page(spark, wh, tmp_path):
    for n, page in enumerate([[record("a"), record("b")], [record("c")]]):
        (tmp_path / f"{2 * n}.json").write_text(json.dumps(page))
    run = extract.new_run(spark, f"file://{tmp_path}/{{offset}}.json", 1, page_limit=2, started_at=DAY)
    got = extract.extract_and_load(wh, extract.Api(spark, tasks=1), run).first()
    assert (got.status, got.pages, got.records, got.inserted, got.raw_rows) == ("complete", 3, 3, 3, 3)


def test_only_months_with_received_ids_are_rewritten(spark, wh):
    old = [{"id": "s", "incident_date": ts("2025-09-03")}, {"id": "o", "incident_date": ts("2025-10-03")},
           {"id": "n", "incident_date": None}, {"id": "x", "incident_date": ts("2025-11-30")}]
    monthly.write_by_month(wh, raw_of(spark, *old))
    before = set(wh.current(*RAW_TABLE)["paths"])
    pages = pages_of(spark, {1: [[record("s", "2025-12-01T00:00:00"), record("w", "2025-11-02T00:00:00"),
                                  record("w", "2025-10-02T00:00:00"), record("v", None)], []]})
    valid = validated_records(pages, runs_of(spark, 1)).where("valid")
    done = merge_records(wh, valid, "2026-01-01 00:00:00")
    assert {tuple(r) for r in done.months.collect()} == {
        (dt.date(2025, 9, 1), 0, 1), (dt.date(2025, 11, 1), 1, 0), (None, 1, 0)}
    kept = before & set(wh.current(*RAW_TABLE)["paths"])
    assert monthly.months_of(kept) == ["2025-10-01"]
    want = ingest(Warehouse.scratch(spark), pages, runs_of(spark, 1), "2026-01-01 00:00:00", target=raw_of(spark, *old))
    assert normalize(table(wh).values()) == normalize(want.collect())


def test_past_loads_can_be_read_until_they_expire(spark, wh):
    stamps = [dt.datetime(2026, 1, d) for d in (1, 2, 3)]
    loads = [[record("a"), record("b", "2025-10-01T00:00:00")], [record("c"), record("a", city="later")],
             [record("b"), record("c"), record("d", "2025-09-01T00:00:00")]]
    wh.create_if_absent(*RAW_TABLE, RAW_SCHEMA)
    seen = {}
    for n, (stamp, records) in enumerate(zip(stamps, loads)):
        merge_records(wh, validated_records(pages_of(spark, {n: [records, []]}), runs_of(spark, n)).where("valid"), stamp)
        seen[stamp] = normalize(table(wh).values())
    read = lambda at: normalize(wh.as_of_load(*RAW_TABLE, at, RAW_SCHEMA).collect())
    assert all(read(s) == seen[s] for s in stamps) and read(dt.datetime(2026, 1, 2, 12)) == seen[stamps[1]]
    assert wh.as_of_load(*RAW_TABLE, dt.datetime(2025, 12, 31), RAW_SCHEMA) is None
    first = wh.as_of_load(*RAW_TABLE, stamps[0], RAW_SCHEMA).inputFiles()
    assert wh.expire(*RAW_TABLE, dt.datetime(2026, 1, 2, 5)) == []
    again = Warehouse(spark, wh.root)
    assert wh.load_stamps(*RAW_TABLE) == again.load_stamps(*RAW_TABLE) == stamps[1:]
    assert all(read(s) == seen[s] for s in stamps[1:])
    shared = set(wh.as_of_load(*RAW_TABLE, stamps[1], RAW_SCHEMA).inputFiles())
    path = lambda f: spark._jvm.org.apache.hadoop.fs.Path(f)
    exists = [path(f).getFileSystem(spark._jsc.hadoopConfiguration()).exists(path(f)) for f in first]
    assert exists == [f in shared for f in first] and True in exists and False in exists
    # Files of another run are named, not deleted.
    assert len(again.expire(*RAW_TABLE, stamps[2])) > 0 and read(stamps[2]) == seen[stamps[2]]


def test_a_bad_release_leaves_all_names_on_the_one_before(spark, wh):
    day = {"incident_date": ts("2025-11-05"), "supervisor_district": "1", "battalion": "B01"}
    good = staging_rows(spark, [{"id": "a", **day}, {"id": "b", **day}, {"id": "c"}])
    bad = good.unionByName(staging_rows(spark, [{"id": "b", **day}, {"id": "a", **day}, {"id": "b"}]))
    first = {r.table_name: tuple(r)[1:] for r in release.release(wh, bad, "2025-11-10").collect()}
    assert first["staging.stg_fire_incidents"] == (2, False, 0) and first["mart.dim_date"] == (0, False, 0)
    told = {r.table_name: tuple(r)[1:] for r in release.release(wh, good, "2025-11-10").collect()}
    assert told == {"staging.stg_fire_incidents": (0, True, 3), "mart.dim_date": (0, True, 9446),
                    "mart.fact_incidents": (0, True, 3), "mart.fact_incident_aggregations": (0, True, 1)}
    with pytest.raises(release.ReleaseRefused, match="mart.fact_incidents: 2"):
        release.release(wh, bad, "2025-11-12", strict=True)
    assert spark.table("mart.fact_incidents").count() == 3 and spark.table("mart.dim_date").count() == 9446
    nulls = good.withColumn("incident_number", F.when(F.col("id") != "a", F.col("incident_number")))
    assert release.release(wh, nulls, "2025-11-12").first()[1:] == (1, False, 3)


def test_saved_records_enter_once(spark, wh):
    records = [record("a", zipcode=1), record("a", city=2), record("b", zipcode=3, alarm_dttm="no"), record("c"),
               record("c", zipcode=4), {"id": "q", "zipcode": 5}, record("", city=6), record("", city=7)]
    runs = runs_of(spark, 1)
    ingest(wh, pages_of(spark, {1: [records, []]}), runs, "2026-01-01 00:00:00", target=raw_of(spark, {"id": "b", "city": "X"}))
    before = table(wh)
    got = {r.pos: (r.id, r.nulled_fields, r.outcome) for r in replay_quarantine(wh, runs).collect()}
    assert got == {0: ("a", ["zipcode"], "added"), 1: ("a", ["city"], "already_stored"),
                   2: ("b", ["alarm_dttm", "zipcode"], "already_stored"), 4: ("c", ["zipcode"], "already_stored"),
                   5: ("q", ["zipcode"], "unusable"), 6: ("", ["city"], "added"), 7: ("", ["city"], "already_stored")}
    after = table(wh)
    assert set(after) - set(before) == {"a", ""} and after["a"].zipcode is None and after["a"].battalion == "B01"
    assert after["a"]._loaded_at > dt.datetime(2026, 1, 1) and all(after[k] == r for k, r in before.items())
    assert [r.outcome for r in replay_quarantine(wh, runs).collect()] == ["unusable"]
    assert normalize(table(wh).values()) == normalize(after.values())


def test_the_stored_rollup_follows_every_batch(spark, wh):
    """Late runs, late pages, a failed run and a replayed batch; every page is a batch of its own."""
    runs = {1: [[record("a", "2025-11-05T00:00:00"), record("b")], []],
            2: [[record("a", battalion="B09"), record("c", "2025-10-05T00:00:00")], []], 3: [[record("x")], 500]}
    pages = pages_of(spark, runs).cache()
    monthly.write_by_month(wh, raw_of(spark, {"id": "b", "incident_date": ts("2025-09-09"), "battalion": "B02",
                                              "supervisor_district": "1"}))
    run_table = []
    job = StreamIngest(wh, lambda: runs_of(spark, *run_table), rollup=ROLLUP)
    order = [(3, 0), (3, 1), (2, 0), (2, 1), (1, 1), (1, 0)]
    stamps = {}
    for n, (run, page) in enumerate(order):
        run_table.append(run)
        batch = pages.where((F.col("extract_id") == run) & (F.col("page_no") == page))
        for _ in range(2 if n == 3 else 1):
            job.process(batch, n)
        raw = wh.read(*RAW_TABLE, schema=RAW_SCHEMA)
        stored = wh.read(*ROLLUP, schema=models.daily_rollup(raw).schema)
        assert normalize(stored.collect()) == normalize(models.daily_rollup(raw).collect())
        stamps[run, page] = table(wh)["a"]._loaded_at if "a" in table(wh) else None
    final = table(wh)
    assert set(final) == {"a", "b", "c"} and final["a"].battalion == "B01"
    # Its last arrival came with run 2, so the late run 1 leaves the stamp alone.
    assert final["a"]._loaded_at == stamps[2, 1] < final["b"]._loaded_at
    assert wh.read(*("raw", "pending_pages"), schema=PAGE_SCHEMA).count() == 0
