"""Pages and runs that arrive in odd forms and orders; all of them are made up for the tests."""

import datetime as dt
import json

import pytest
from helpers import ts
from pyspark.sql import functions as F

from sirenflow.operators.audit import ConstraintViolation
from sirenflow.plans.ingest import ingest
from sirenflow.plans.models import as_date
from sirenflow.plans.refresh import refresh_models
from sirenflow.schema import RAW_COLUMNS, RAW_SCHEMA
from sirenflow.sources.pages import json_elements
from sirenflow.streaming.ingest_stream import StreamIngest
from sirenflow.streaming.landing import PAGE_SCHEMA
from sirenflow.warehouse import Warehouse


def test_elements_keep_their_numbers(spark):
    long = "\\u00e9\\\"7" * 20_000
    bodies = ['[{"a": 1.10, "b": [1e400, -0.5E+3]}, null, 7, {"7": "8, 9"}]',
              '[{"n":0.12345678901234567890, "t": true, "z": null}]', '[{"s": "%s", "n": 2.50}]' % long,
              '[1.2.3]', '[01]', '{"a": 1}', '[]', 'down']
    rows = spark.createDataFrame(list(enumerate(bodies)), "k int, body string")
    got = [r.e for r in rows.select("k", json_elements(F.col("body")).alias("e")).orderBy("k").collect()]
    assert got[0] == ['{"a":1.10,"b":[1e400,-0.5E+3]}', "null", "7", '{"7":"8, 9"}']
    assert got[1] == ['{"n":0.12345678901234567890,"t":true,"z":null}']
    assert json.loads(got[2][0])["s"] == 'é"7' * 20_000 and got[2][0].endswith('"n":2.50}')
    assert got[3] is None and got[4] is None and got[6] == [] and got[7] is None


def _page(run, page, records, minute):
    return run, page, page * 10, 200, dt.datetime(2026, 1, 1, 12, minute), json.dumps(records)


def _record(name, address, loaded):
    return {"id": name, "incident_number": "N" + name, "address": address, "data_loaded_at": f"2026-01-0{loaded}T00:00:00"}


def test_runs_that_end_out_of_order_load_as_in_order(spark):
    # The second run begins later, ends first and lacks page 1; the third ends last.
    batches = [
        [_page(1, 0, [_record("a", "first", 1), _record("old", "new", 1)], 0),
         _page(2, 0, [_record("a", "second", 2), _record("b", "second", 2)], 1), _page(2, 2, [], 2)],
        [_page(1, 1, [_record("b", "first", 1), _record("c", "first", 1)], 3)],
        [_page(1, 2, [], 4), _page(3, 0, [_record("c", "third", 3), _record("old", "newer", 3)], 5)],
        [_page(3, 1, [], 6)],
    ]
    runs = spark.createDataFrame([(k, ts(f"2026-01-01T0{k}:00:00"), ts("2025-12-01")) for k in (1, 2, 3)],
                                 "extract_id long, started_at timestamp_ntz, since_ts timestamp_ntz")
    stored = dict.fromkeys(RAW_COLUMNS) | {"id": "old", "incident_number": "Nold", "address": "stored",
                                           "data_loaded_at": ts("2025-01-01"), "_loaded_at": ts("2025-01-01")}
    raw = spark.createDataFrame([tuple(stored[f.name] for f in RAW_SCHEMA.fields)], RAW_SCHEMA)
    whole = spark.createDataFrame([p for b in batches for p in b], PAGE_SCHEMA)
    expected = ingest(Warehouse.scratch(spark), whole, runs, target=raw).drop("_loaded_at")
    warehouse = Warehouse.scratch(spark)
    warehouse.create_namespaces()
    warehouse.write("raw", "fire_incidents", raw)
    for number, pages in enumerate(batches):
        # A new object each time, as after a restart.
        StreamIngest(warehouse, runs).process(spark.createDataFrame(pages, PAGE_SCHEMA), number)
    got = warehouse.read("raw", "fire_incidents").drop("_loaded_at")
    assert sorted(got.collect()) == sorted(expected.select(*got.columns).collect())
    assert {r.id: (r.address, r.data_loaded_at.day) for r in got.collect()} == {
        "a": ("first", 2), "b": ("first", 2), "c": ("first", 3), "old": ("stored", 3)}
    assert warehouse.read("raw", "pending_pages").count() == 0


def test_broken_constraints_stop_a_refresh(spark):
    row = dict.fromkeys(RAW_COLUMNS) | {"id": "a"}
    raw = spark.createDataFrame([tuple(row[f.name] for f in RAW_SCHEMA.fields)],
                                ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields))
    warehouse = Warehouse.scratch(spark)
    with pytest.raises(ConstraintViolation, match="null_incident_number=1"):
        refresh_models(warehouse, raw, enforce=True)
    assert not warehouse.exists("staging", "stg_fire_incidents")


def test_today_is_the_default_date():
    assert abs(as_date(None) - dt.datetime.now(dt.timezone.utc).date()) <= dt.timedelta(days=1)
