"""Values and sizes at which a job must not change its behaviour; all rows are made up for the tests."""

from decimal import Decimal

from helpers import staging_rows, ts
from pyspark.sql import functions as F

from sirenflow.plans.approx import heavy_hitter_addresses
from sirenflow.plans.learning import daily_volume_forecast
from sirenflow.plans.models import daily_rollup
from sirenflow.plans.views import define_rollup_view
from sirenflow.sources.pages import run_ends
from sirenflow.streaming.ingest_stream import run_states


def test_a_padded_empty_page_ends_a_run(spark):
    pages = spark.createDataFrame([(1, 0, 200, '[{"a": 1}]'), (1, 2, 200, "[" + " " * 70 + "]\n"), (2, 0, 200, "[[]]")],
                                  "extract_id long, page_no int, status int, body string")
    assert [tuple(r) for r in run_ends(pages).collect()] == [(1, 2, 200)]
    assert {r.extract_id: r.state for r in run_states(pages).collect()} == {1: "complete", 2: "open"}


def _incident(n, alarm, arrival):
    return dict(id=str(n), incident_date=ts("2025-01-01"), supervisor_district="1", battalion="B01",
                alarm_dttm=ts(alarm), arrival_dttm=ts(arrival))


def test_means_of_decades_are_exact_and_the_view_follows_its_table(spark, tmp_path):
    path = str(tmp_path / "staging")
    first = staging_rows(spark, [_incident(1, "1970-01-01", "2025-01-01")])
    more = staging_rows(spark, [_incident(2, "2025-01-01T00:00:01", "2025-01-01"),
                                _incident(3, "2025-01-01", "2025-01-01T00:00:00.000001")])
    first.write.parquet(path)
    view = define_rollup_view(spark, path, "rollup_under_test")
    assert view.first().avg_response_time_seconds == Decimal("1735689600.0000000000")
    for rows, mode in ((more, "append"), (more, "overwrite")):
        rows.write.mode(mode).parquet(path)
        assert spark.table("rollup_under_test").collect() == daily_rollup(spark.read.parquet(path)).collect()
    assert spark.table("rollup_under_test").first().avg_response_time_seconds == Decimal("-0.4999995000")


def test_small_shares_are_not_rounded(spark):
    rows = staging_rows(spark, [dict(id=str(k), address=f"{'A' if k < 5 else k} ST") for k in range(1000)])
    got = heavy_hitter_addresses(rows, share=0.004)
    assert [r.approx_units for r in got.collect()] == [5]


def test_forecast_uses_the_whole_history(spark):
    rows = staging_rows(spark, [dict(id=str(k), supervisor_district="1", incident_date=ts("2025-01-06")) for k in range(8)])
    got = daily_volume_forecast(rows, as_of="2025-06-30").where(F.dayofweek("day") == 2)
    assert all(r.history_days == 26 and 0 <= r.forecast_units < 1 for r in got.collect())
