"""Corrections and withdrawals taken into all tables, on rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from helpers import normalize, staging_rows, ts
from test_loads import pages_of, raw_of, record, runs_of
from sirenflow.plans import corrections, models, monthly
from sirenflow.plans.ingest import ingest, validated_records
from sirenflow.plans.refresh import FACT_TABLE, ROLLUP_TABLE, STAGING_TABLE, write_clustered_fact
from sirenflow.schema import RAW_SCHEMA, RAW_TABLE, STAGING_SCHEMA
from sirenflow.session import Scratch
from sirenflow.warehouse import Warehouse


@pytest.fixture
def wh(spark):
    return Warehouse.scratch(spark)


def cells(rows):
    return {(r.incident_date_id.date().isoformat(), r.supervisor_district, r.battalion): (
        r.total_incidents, r.avg_response_time_seconds and int(r.avg_response_time_seconds)) for r in rows.collect()}


def test_the_last_valid_record_of_a_complete_run_counts(spark, wh):
    pages = pages_of(spark, {
        1: [[record("moved"), record("cleared"), record("same"), record("back")], []],
        2: [[record("moved", date="2025-12-01T00:00:00"), record("back", battalion="B05")],
            [record("cleared", battalion=None), record("moved", date="2025-12-02T00:00:00", city="x "),
             record("same", zipcode=7)], []],
        3: [[record("same", battalion="B99")], 500],
        4: [[record("back")], []]})
    runs = runs_of(spark, 1, 2, 3, 4)
    stored = raw_of(spark, {"id": "old", "incident_date": ts("2025-10-01"), "supervisor_district": "1", "battalion": "B"})
    ingest(wh, pages, runs, target=stored)
    want = {("2025-10-01", "1", "B"): (1, None), ("2025-11-05", "3", "B01"): (2, 360), ("2025-12-02", "3", "B01"): (1, 360)}
    assert cells(corrections.apply_source_corrections(wh, pages, runs)) == want
    raw = {r.id: r for r in wh.read(*RAW_TABLE, schema=RAW_SCHEMA).collect()}
    assert raw["moved"].city == "x " and raw["cleared"].battalion is None and len(raw) == 5
    assert normalize(wh.read(*STAGING_TABLE, schema=STAGING_SCHEMA).collect()) == normalize(
        models.staging_rebuild(wh.read(*RAW_TABLE, schema=RAW_SCHEMA)).collect())
    files = [wh.current(*t)["paths"] for t in (RAW_TABLE, STAGING_TABLE, ROLLUP_TABLE)]
    assert cells(corrections.apply_source_corrections(wh, pages, runs)) == want
    assert files == [wh.current(*t)["paths"] for t in (RAW_TABLE, STAGING_TABLE, ROLLUP_TABLE)]

    # A later correction rewrites the months it touches, also in the stored rollup.
    more = pages.union(pages_of(spark, {5: [[record("moved")], []]}))
    corrected = corrections.apply_source_corrections(wh, more, runs_of(spark, 1, 2, 3, 4, 5))
    assert cells(corrected) == {("2025-10-01", "1", "B"): (1, None), ("2025-11-05", "3", "B01"): (3, 360)}
    october = lambda paths: [p for p in paths if "2025-10" in p]
    assert october(files[0]) and october(files[0]) == october(wh.current(*RAW_TABLE)["paths"])


def test_saved_records_serve_ingest_and_corrections(spark, wh):
    pages = pages_of(spark, {1: [[record("moved"), record("same"), record("bad", zipcode=7)], []],
                             2: [[record("moved", date="2025-12-01T00:00:00")], []]})
    runs = runs_of(spark, 1, 2)
    saved = Scratch(spark).save(validated_records(pages, runs, dedupe_pages=False))
    # Made up for the test: to decode such a body would stop the job.
    torn = pages.withColumn("body", F.when(F.length("body") > 2, "torn").otherwise(F.col("body")))
    ingest(wh, torn, runs, target=raw_of(spark, {"id": "old"}), validated=saved)
    assert cells(corrections.apply_source_corrections(wh, torn, runs, saved)) == {
        ("2025-11-05", "3", "B01"): (1, 360), ("2025-12-01", "3", "B01"): (1, 360)}
    assert [r.id for r in wh.read("raw", "rejected_records").collect()] == ["bad"]


@pytest.mark.parametrize("by_month", [True, False])
def test_withdrawn_responses_leave_all_tables(spark, wh, by_month):
    unit = lambda key, day, seconds=60, **more: {
        "id": key, "incident_date": ts(day), "supervisor_district": "1", "battalion": "B", "_loaded_at": ts("2025-12-01"),
        "alarm_dttm": ts(day + "T10:00"), "arrival_dttm": ts(f"{day}T10:{seconds // 60:02d}"), **more}
    rows = [unit("kept", "2025-12-05"), unit("gone", "2025-12-05", 180), unit("alone", "2026-01-02"),
            unit("unnamed", "2025-12-05"), unit("old", "2025-10-01"), {"id": "undated"}]
    staged = staging_rows(spark, [r for r in rows if r["id"] != "alone"] + [unit("alone", "2026-02-02")])
    raw = raw_of(spark, *rows)
    pages = pages_of(spark, {1: [[record("kept"), {"incident_number": "Nunnamed"}, {"incident_number": "N-unnamed", "id": ""},
                                  {"incident_number": "N-gone", "id": "other"}, {"id": 5}], []]})
    if by_month:
        monthly.write_by_month(wh, raw)
    else:
        wh.write(*RAW_TABLE, raw)
    wh.write(*STAGING_TABLE, staged)
    write_clustered_fact(wh, models.incident_fact(staged, "2025-12-31"), monthly.MONTH)
    wh.write(*ROLLUP_TABLE, models.daily_rollup(staged))
    got = {r.table_name: tuple(r)[1:] for r in corrections.remove_withdrawn(wh, pages, runs_of(spark, 1)).collect()}
    assert got == {"raw.fire_incidents": (2, 0, 4), "staging.stg_fire_incidents": (2, 0, 4),
                   "mart.fact_incidents": (2, 0, 4), "mart.fact_incident_aggregations": (1, 1, 2)}
    assert cells(wh.read(*ROLLUP_TABLE)) == {("2025-10-01", "1", "B"): (1, 60), ("2025-12-05", "1", "B"): (2, 60)}
    assert {r.incident_id for r in wh.read(*FACT_TABLE).collect()} == {"kept", "unnamed", "old", "undated"}
    assert {r.id for r in wh.read(*corrections.WITHDRAWN_TABLE).collect()} == {"gone", "alone"}
    again = corrections.remove_withdrawn(wh, pages, runs_of(spark, 1)).collect()
    assert {tuple(r)[1:3] for r in again} == {(0, 0)}
