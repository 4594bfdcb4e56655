"""Upsert, keyed replace and the incremental models on hand-computed cases."""

# Every record, page body and error page in this file is made up for the tests.

import datetime as dt

from pyspark.sql import functions as F

from sirenflow.operators.merge import keyed_replace, upsert_first_payload
from sirenflow.plans import incremental, models
from sirenflow.schema import RAW_COLUMNS, STAGING_COLUMNS
from tests.helpers import normalize, staging_rows, ts

T1 = ts("2024-03-05T12:00:00")
T2 = ts("2024-03-08T12:00:00")


def test_upsert_keeps_first_payload(spark):
    load1 = staging_rows(spark, [
        {"id": "x", "battalion": "B1", "data_loaded_at": ts("2024-03-05T00:00:00"), "_loaded_at": T1},
        {"id": "y", "battalion": None, "data_loaded_at": ts("2024-03-05T00:00:00"), "_loaded_at": T1},
        {"id": "w", "battalion": "B4", "data_loaded_at": ts("2024-03-05T00:00:00"), "_loaded_at": T1},
    ]).select(*RAW_COLUMNS)
    load2 = staging_rows(spark, [
        {"id": "x", "battalion": "B9", "data_loaded_at": ts("2024-03-04T00:00:00")},
        {"id": "y", "battalion": "B2", "data_loaded_at": ts("2024-03-06T00:00:00")},
        {"id": "z", "battalion": "B3", "data_loaded_at": ts("2024-03-07T00:00:00")},
        {"id": "z", "battalion": "B8", "data_loaded_at": ts("2024-03-06T00:00:00")},
    ]).select(*RAW_COLUMNS).withColumn("seq", F.monotonically_increasing_id())
    # Arrival order is explicit: the order the rows were listed in.
    seq = {"x": 0, "y": 1}
    load2 = load2.withColumn("seq", F.when(F.col("id") == "z", F.when(F.col("battalion") == "B3", 2).otherwise(3))
                             .otherwise(F.when(F.col("id") == "x", seq["x"]).otherwise(seq["y"])))
    out = upsert_first_payload(load1, load2, "id", "seq", ["data_loaded_at"], T2, columns=RAW_COLUMNS)
    got = {r.id: (r.battalion, r.data_loaded_at.date().isoformat(), r._loaded_at) for r in out.collect()}
    assert got == {
        "x": ("B1", "2024-03-04", T2),
        "y": (None, "2024-03-06", T2),
        "z": ("B3", "2024-03-06", T2),
        "w": ("B4", "2024-03-05", T1),
    }
    again = upsert_first_payload(out, load2, "id", "seq", ["data_loaded_at"], T2 + dt.timedelta(1),
                                 columns=RAW_COLUMNS)
    assert normalize(again.drop("_loaded_at").collect()) == normalize(out.drop("_loaded_at").collect())


def test_keyed_replace_is_idempotent(spark):
    target = staging_rows(spark, [{"id": "a", "battalion": "B1"}, {"id": "b", "battalion": "B2"}])
    batch = staging_rows(spark, [{"id": "b", "battalion": "B7"}, {"id": "c", "battalion": "B3"}])
    once = keyed_replace(target, batch, "id")
    twice = keyed_replace(once, batch, "id")
    assert sorted((r.id, r.battalion) for r in once.collect()) == [("a", "B1"), ("b", "B7"), ("c", "B3")]
    assert normalize(once.collect()) == normalize(twice.collect())


def _incremental_case(spark):
    old = [{"id": "o1", "incident_date": ts("2024-03-10T00:00:00"), "_loaded_at": T1},
           {"id": "o2", "incident_date": ts("2024-03-08T00:00:00"), "_loaded_at": T1}]
    new = [{"id": "n11", "incident_date": ts("2024-03-11T00:00:00"), "_loaded_at": T2},
           {"id": "n10", "incident_date": ts("2024-03-10T00:00:00"), "_loaded_at": T2},
           {"id": "n09", "incident_date": ts("2024-03-09T00:00:00"), "_loaded_at": T2},
           {"id": "nnull", "incident_date": None, "_loaded_at": T2}]
    return staging_rows(spark, old + new)


def test_fact_incremental_modes(spark):
    staging = _incremental_case(spark)
    split = "2024-03-07 00:00:00"
    by_date = {r.incident_id for r in incremental.fact_incremental(staging, "2024-03-31", split).collect()}
    by_load = {r.incident_id for r in incremental.fact_incremental_by_load(staging, "2024-03-31", split).collect()}
    assert by_date == {"o1", "o2", "n11"}
    assert by_load == {"o1", "o2", "n11", "n10", "n09", "nnull"}
    full = {r.incident_id for r in models.incident_fact(staging, "2024-03-31").collect()}
    assert by_load == full
    gap = {(r.id, r.reason) for r in incremental.fact_incremental_gap(staging, "2024-03-31", split).collect()}
    assert gap == {("n10", "same_day"), ("n09", "earlier_date"), ("nnull", "null_date")}


def test_empty_target_is_first_run(spark):
    staging = _incremental_case(spark)
    early = "2000-01-01 00:00:00"
    got = incremental.fact_incremental(staging, "2024-03-31", early).count()
    assert got == staging.count()


def test_staging_refresh_equals_rebuild(spark, sf001):
    from sirenflow.sources.tables import raw_incidents
    raw = raw_incidents(spark, sf001)
    marks = sorted(r[0] for r in raw.select("_loaded_at").distinct().collect())
    earlier = raw.where(F.col("_loaded_at") <= F.lit(str(marks[len(marks) // 2])).cast("timestamp_ntz"))
    partial = models.staging_rebuild(earlier)
    refreshed = incremental.staging_refresh(raw, partial)
    rebuilt = models.staging_rebuild(raw)
    assert refreshed.columns == STAGING_COLUMNS
    assert refreshed.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(refreshed).count() == 0


def test_staging_refresh_skips_rows_at_the_mark(spark):
    staging = staging_rows(spark, [{"id": "a", "_loaded_at": T1}])
    raw = staging_rows(spark, [{"id": "a", "battalion": "B5", "_loaded_at": T1},
                               {"id": "b", "_loaded_at": T1},
                               {"id": "c", "_loaded_at": T2}]).select(*RAW_COLUMNS)
    got = sorted((r.id, r.battalion) for r in incremental.staging_refresh(raw, staging).collect())
    assert got == [("a", None), ("c", None)]


def test_rollup_incremental_equals_rebuild(spark, sf001):
    from sirenflow.sources.tables import stg_incidents
    staging = stg_incidents(spark, sf001)
    inc = incremental.rollup_incremental_by_split(staging)
    full = models.daily_rollup(staging)
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0
