"""Record validation, point renderings and paging, on invented records."""

# Every record, page body and error page in this file is made up for the tests.

import json

import pytest

from sirenflow.operators.validation import validate
from sirenflow.sources import pages as page_source

BASE = {"incident_number": "N1", "id": "I1", "data_loaded_at": "2024-01-02T03:04:05.000"}


def _validate(spark, records, profile="load"):
    df = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)], "pos int, record string")
    return validate(df, profile, keep=["pos"]).orderBy("pos").collect()


RULE_CASES = [
    (BASE, []),
    ({"id": "I1", "data_loaded_at": "2024-01-02"}, ["incident_number"]),
    ({**BASE, "id": None}, ["id"]),
    ({**BASE, "id": ""}, []),
    ({**BASE, "zipcode": 94103}, ["zipcode"]),
    ({**BASE, "alarm_dttm": "2024-01-02T03:04:05.000"}, []),
    ({**BASE, "alarm_dttm": "2024-01-02"}, []),
    ({**BASE, "alarm_dttm": ""}, ["alarm_dttm"]),
    ({**BASE, "alarm_dttm": "2024"}, ["alarm_dttm"]),
    ({**BASE, "alarm_dttm": "2024-02-30T00:00:00"}, ["alarm_dttm"]),
    ({**BASE, "alarm_dttm": "2024-01-02T03:04:05Z"}, ["alarm_dttm"]),
    ({**BASE, "alarm_dttm": "2024-01-02T03:04:05-08:00"}, ["alarm_dttm"]),
    ({**BASE, "mystery": 5}, []),
    ({**BASE, "point": "POINT(1 2)"}, ["point"]),
    ({**BASE, "point": {}}, []),
    ({"zipcode": 1}, ["incident_number", "id", "zipcode", "data_loaded_at"]),
]


def test_validation_rules(spark):
    rows = _validate(spark, [record for record, _ in RULE_CASES])
    for row, (record, errors) in zip(rows, RULE_CASES):
        assert list(row.errors) == errors, record
        assert row.valid == (not errors)


def test_strict_profile_requires_incident_date(spark):
    loose = _validate(spark, [BASE])[0]
    strict = _validate(spark, [BASE], "strict")[0]
    assert loose.valid and not strict.valid and list(strict.errors) == ["incident_date"]


POINT_CASES = [
    ({"type": "Point", "coordinates": [-122.4194, 37.0]},
     "{'type': 'Point', 'coordinates': [-122.4194, 37.0]}", "POINT(-122.4194 37.0)"),
    ({"type": "Point", "coordinates": [-122.5, 37, 12]},
     "{'type': 'Point', 'coordinates': [-122.5, 37.0, 12.0]}", "POINT(-122.5 37.0)"),
    ({"type": "Point", "coordinates": [-122.5]}, "{'type': 'Point', 'coordinates': [-122.5]}", None),
    ({}, None, None),
    ({"latitude": "37.7", "longitude": "-122.4"}, '{"latitude":"37.7","longitude":"-122.4"}', None),
    ({"type": "Point", "coordinates": [0.00001, 1e22]},
     "{'type': 'Point', 'coordinates': [0.00001, 10000000000000000000000.0]}",
     "POINT(0.00001 10000000000000000000000.0)"),
]


def test_point_renderings(spark):
    loose = _validate(spark, [{**BASE, "point": p} for p, _, _ in POINT_CASES])
    strict = _validate(spark, [{**BASE, "point": p, "incident_date": "2024-01-01"} for p, _, _ in POINT_CASES],
                       "strict")
    for lo, st, (point, text, wkt) in zip(loose, strict, POINT_CASES):
        assert lo.point == text, point
        assert st.point == wkt, point


def _pages(spark, rows):
    return spark.createDataFrame(
        [(e, p, p * 2, s, None, b) for e, p, s, b in rows],
        "extract_id bigint, page_no int, page_offset bigint, status int, fetched_at timestamp_ntz, body string")


def _runs(spark, ids):
    return spark.createDataFrame([(i, None, None, 2, "x") for i in ids],
                                 "extract_id bigint, started_at timestamp_ntz, since_ts timestamp_ntz, "
                                 "page_limit int, endpoint string")


def test_five_records_in_pages_of_two(spark):
    recs = [json.dumps({**BASE, "id": f"I{i}"}) for i in range(5)]
    pages = _pages(spark, [(1, 0, 200, f"[{recs[0]},{recs[1]}]"), (1, 1, 200, f"[{recs[2]},{recs[3]}]"),
                           (1, 2, 200, f"[{recs[4]}]"), (1, 3, 200, "[]")])
    for n in (1, 3):
        got = page_source.counted_records(pages.repartition(n), _runs(spark, [1]))
        assert sorted((r.page_no, r.pos) for r in got.collect()) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 0)]
    summary = page_source.scan_summary(pages, _runs(spark, [1])).collect()[0]
    assert (summary.status, summary.pages, summary.records, summary.first_error_status) == ("complete", 4, 5, None)


def test_failed_and_empty_runs(spark):
    rec = json.dumps(BASE)
    pages = _pages(spark, [(1, 0, 200, "[]"), (2, 0, 200, f"[{rec}]"), (2, 1, 500, "<html>oops</html>"),
                           (3, 0, 200, f"[{rec}]")])
    assert page_source.counted_records(pages, _runs(spark, [1, 2, 3])).count() == 0
    got = {r.extract_id: (r.status, r.pages, r.records, r.first_error_status)
           for r in page_source.scan_summary(pages, _runs(spark, [1, 2, 3, 4])).collect()}
    assert got == {1: ("complete", 1, 0, None), 2: ("failed", 2, 1, 500),
                   3: ("incomplete", 1, 1, None), 4: ("incomplete", 0, 0, None)}


def test_malformed_200_body_fails(spark):
    from pyspark.errors import PySparkException
    # A deliberately broken body, made up for this test.
    pages = _pages(spark, [(1, 0, 200, "<html>not json</html>")])
    with pytest.raises(Exception) as info:
        page_source.landed_records(pages).collect()
    assert "not a JSON array" in str(info.value) or isinstance(info.value, PySparkException)
    assert page_source.malformed_pages(pages).count() == 1
