"""A long backlog of pages is taken in few batches and loads; all pages are made up for the tests."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from test_loads import DAY, raw_of, record, runs_of
from helpers import ts

from sirenflow import queries
from sirenflow.operators.validation import validate
from sirenflow.plans import extract
from sirenflow.schema import RAW_TABLE
from sirenflow.sources.pages import UP_TO_NUMBER, decode_bodies, json_elements
from sirenflow.streaming import ingest_stream, live
from sirenflow.streaming.landing import PAGE_SCHEMA, deliver_pages
from sirenflow.warehouse import Warehouse

RUNS = range(1, 21)


def _pages(spark):
    """Twenty runs of two pages, each page fetched in a minute of its own."""
    return spark.createDataFrame([
        (run, page, page, 200, DAY + dt.timedelta(days=run, minutes=page),
         json.dumps([] if page else [record(f"r{run}"), record("all", battalion=f"B{run:02d}")]))
        for run in RUNS for page in (0, 1)], PAGE_SCHEMA)


@pytest.fixture
def kept(spark, tmp_path, monkeypatch):
    """A folder of tables, and the warehouses that jobs over it make."""
    _pages(spark).write.parquet(str(tmp_path / "api_pages.parquet"))
    runs_of(spark, *RUNS).write.parquet(str(tmp_path / "extract_runs.parquet"))
    raw_of(spark, {"id": "old", "incident_date": ts("2025-10-01")}).write.parquet(str(tmp_path / "raw_incidents.parquet"))
    made, scratch = [], Warehouse.scratch
    monkeypatch.setattr(Warehouse, "scratch", lambda s: made.append(scratch(s)) or made[-1])
    return str(tmp_path), made


def test_pages_are_delivered_whole_and_in_fetch_order(spark, tmp_path):
    seen, newest = set(), dt.datetime.min
    for number, total in deliver_pages(_pages(spark), str(tmp_path / "landing")):
        rows = {tuple(r) for r in spark.read.schema(PAGE_SCHEMA).parquet(str(tmp_path / "landing")).collect()}
        assert min(r[4] for r in rows - seen) > newest and total == 4
        seen, newest = rows, max(r[4] for r in rows)
    assert number == 4 and seen == {tuple(r) for r in _pages(spark).collect()}


@pytest.mark.parametrize("job, table, rows", [
    ("ingest_restart", RAW_TABLE, 22), ("ingest_stream", RAW_TABLE, 22),
    ("stream_daily_rollup", ingest_stream.PENDING_TABLE, 1), ("stream_first_seen_ids", live.FIRST_SEEN_TABLE, 21),
    ("stream_delay_alerts", live.DISTRICT_HOURS_TABLE, 1), ("stream_hourly_district_volume", live.DISTRICT_HOURS_TABLE, 1),
    ("extract_and_load", RAW_TABLE, 20)])
def test_a_backlog_rewrites_tables_few_times(spark, kept, job, table, rows):
    folder, made = kept
    assert len(getattr(queries, job)(spark, folder).collect()) == rows
    assert len(made[0]._log_rows(*table)) <= 6


def test_runs_before_an_unreadable_page_are_loaded(spark):
    wh = Warehouse.scratch(spark)
    bad = spark.createDataFrame([(3, 0, 0, 200, DAY + dt.timedelta(days=3), "{}")], PAGE_SCHEMA)
    pages = _pages(spark).where("extract_id != 3 or page_no = 1").union(bad)
    with pytest.raises(Exception, match="not a JSON array"):
        extract.extract_and_load(wh, extract.Landed(pages), runs_of(spark, 1, 2, 3, 4, 5))
    assert sorted((r.extract_id, r.status, r.raw_rows) for r in wh.read(*extract.LEDGER_TABLE).collect()) == [
        (1, "complete", 2), (2, "complete", 3), (3, "failed", 3)]
    assert {r.id for r in wh.read(*RAW_TABLE).collect()} == {"r1", "r2", "all"}


def _plan(df):
    return df._jdf.queryExecution().toString()


def _whole_plan(df):
    """The optimized plan with all columns, of which Spark otherwise leaves some out."""
    key = "spark.sql.debug.maxToStringFields"
    before = df.sparkSession.conf.get(key)
    df.sparkSession.conf.set(key, "1000")
    try:
        return _plan(df).split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    finally:
        df.sparkSession.conf.set(key, before)


def test_a_body_is_parsed_once(spark):
    physical = _plan(decode_bodies(_pages(spark))).split("== Physical Plan ==")[1]
    assert physical.count("from_json") == 1


def test_counting_hours_renders_no_points(spark):
    # Made-up record whose only fault is its point, which still has to be found.
    bad = spark.createDataFrame([(1, 0, 0, 200, DAY, json.dumps([record("bad", point="here"), record("good")]))], PAGE_SCHEMA)
    firsts = live.first_arrivals(bad)
    assert [r.id for r in firsts.collect()] == ["good"]
    assert "get_json_object" not in _whole_plan(firsts)


def test_coordinates_are_looked_at_singly_only_in_e_notation(spark):
    # Made-up points.
    points = [[-122.5, 37.0], [1e-05, 2.5e10], []]
    rows = spark.createDataFrame([(n, json.dumps(record(str(n), point={"type": "Point", "coordinates": p})))
                                  for n, p in enumerate(points)], "n int, record string")
    checked = validate(rows, "load")
    assert [r.point for r in checked.orderBy("n").collect()] == [
        "{'type': 'Point', 'coordinates': [%s]}" % c for c in ("-122.5, 37.0", "0.00001, 25000000000.0", "")]
    assert "as array<string>" in _whole_plan(checked)


def test_a_body_is_searched_once_per_number(spark):
    # Made-up records with many strings; digits within strings are no numbers.
    body = '[{"a":"1.50","b":"x \\" 2.50","c":-1.50,"d":["7",1E+05,null]},"8",-0,2.0]'
    row = spark.createDataFrame([(body,)], "body string").select(
        F.regexp_count("body", F.lit(UP_TO_NUMBER)).alias("found"), json_elements(F.col("body")).alias("elements")).first()
    assert row.found == 4
    assert row.elements == ['{"a":"1.50","b":"x \\" 2.50","c":-1.50,"d":["7",1E+05,null]}', "8", "-0", "2.0"]


def test_pages_of_one_run_are_not_left_to_one_task(spark):
    pages = extract.Landed(_pages(spark)).pages_of_all(runs_of(spark, 1, 2).collect())
    assert pages.count() == 4 and "SortMergeJoin" not in _plan(pages)


def test_long_pages_are_stored_in_groups_of_few(spark, tmp_path):
    # Made-up bodies of a megabyte each, all different.
    pages = spark.createDataFrame([(1, n, n, 200, DAY, json.dumps([os.urandom(1 << 19).hex()])) for n in range(60)], PAGE_SCHEMA)
    list(deliver_pages(pages.coalesce(1), str(tmp_path / "landing")))
    metas = [pq.read_metadata(f) for f in (tmp_path / "landing").glob("*.parquet")]
    assert sum(m.num_rows for m in metas) == 60
    assert max(m.row_group(g).num_rows for m in metas for g in range(m.num_row_groups)) <= 30


def test_a_batch_of_ids_is_taken_from_the_state_once(spark, kept, monkeypatch):
    merge, cached = live.keyed_replace, []
    monkeypatch.setattr(live, "keyed_replace", lambda old, new, key: cached.append(new.is_cached) or merge(old, new, key))
    assert queries.stream_first_seen_ids(spark, kept[0]).count() == 21
    assert cached and all(cached)
