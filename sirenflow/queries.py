"""Runnable jobs over a folder of incident tables.

Every function takes `(spark, data_dir)`, reads the Parquet tables in
`data_dir` (`api_pages`, `extract_runs`, `raw_incidents`, `stg_incidents`),
and returns a DataFrame. Jobs that maintain tables write them into a fresh
warehouse inside the session's shared checkpoint folder and return the
table read back; production callers use the functions in `sirenflow.plans`
with their own `Warehouse`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.operators import audit
from sirenflow.plans import analytics, approx, history, incremental, learning, models, page_reports, reports
from sirenflow.plans import ingest as ingest_plan
from sirenflow.sources import pages as page_source
from sirenflow.sources.tables import api_pages, extract_runs, raw_incidents, stg_incidents
from sirenflow.warehouse import Warehouse

#: The day the extract runs of the tables begin; reports over them look back from here.
AS_OF = dt.date(2025, 12, 20)


# -- models -------------------------------------------------------------------
def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rollup of staging, written as the mart table and read back."""
    wh = Warehouse.scratch(spark)
    wh.create_namespaces()
    return wh.write("mart", "fact_incident_aggregations",
                    models.daily_rollup(stg_incidents(spark, data_dir)))


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar of every day from 2000-01-01 to the as-of date with its parts."""
    return models.date_dimension(spark, AS_OF)


def incident_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident fact: one row per staged unit response with times and calendar parts; written and read back."""
    wh = Warehouse.scratch(spark)
    wh.create_namespaces()
    return wh.write("mart", "fact_incidents", models.incident_fact(stg_incidents(spark, data_dir), AS_OF))


def incident_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact extended with staged rows dated after its newest date (rows loaded before the split form the old fact)."""
    wh = Warehouse.scratch(spark)
    wh.create_namespaces()
    out = incremental.fact_incremental(stg_incidents(spark, data_dir), AS_OF)
    return wh.write("mart", "fact_incidents", out)


def incident_fact_incremental_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact extended by load stamp, so late, same-day and undated rows arrive."""
    wh = Warehouse.scratch(spark)
    wh.create_namespaces()
    out = incremental.fact_incremental_by_load(stg_incidents(spark, data_dir), AS_OF)
    return wh.write("mart", "fact_incidents", out)


def fact_incremental_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows the date-based incremental fact misses, with the reason."""
    return incremental.fact_incremental_gap(stg_incidents(spark, data_dir), AS_OF)


def staging_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rebuilt in full from raw; written and read back."""
    wh = Warehouse.scratch(spark)
    wh.create_namespaces()
    return wh.write("staging", "stg_fire_incidents",
                    models.staging_rebuild(raw_incidents(spark, data_dir).dropDuplicates(["id"])))


def staging_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging brought up to date with raw rows loaded after its newest stamp; written and read back."""
    wh = Warehouse.scratch(spark)
    wh.create_namespaces()
    out = incremental.staging_refresh(raw_incidents(spark, data_dir), stg_incidents(spark, data_dir))
    return wh.write("staging", "stg_fire_incidents", out)


def rollup_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the old rollup by day, then rewrite only the changed days."""
    from sirenflow.functions.timecalc import ntz_literal
    from sirenflow.schema import ROLLUP_COLUMNS as cols
    staging = stg_incidents(spark, data_dir)
    split = incremental.DEFAULT_SPLIT
    wh = Warehouse.scratch(spark)
    wh.create_namespaces()
    old_rows = staging.where(F.col("_loaded_at") < ntz_literal(split))
    new_rows = staging.where(F.col("_loaded_at") >= ntz_literal(split))
    by_day = F.col("incident_date_id").cast("date").alias("incident_day")
    wh.write("mart", "fact_incident_aggregations",
             models.daily_rollup(old_rows).select("*", by_day), partition_by="incident_day")
    replaced = old_rows.join(new_rows.select("id"), "id", "left_semi")
    days = incremental.changed_days(new_rows, replaced).cache()
    fresh = incremental.rollup_for_days(staging, days).select("*", by_day)
    out = wh.replace_partitions("mart", "fact_incident_aggregations", fresh, "incident_day",
                                days.select(F.col("incident_date_id").cast("date")))
    return out.select(*cols)


def report_window_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rollup cells of the trailing 30-day report window."""
    return reports.report_window(models.daily_rollup(stg_incidents(spark, data_dir)), AS_OF)


def response_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 newest and busiest (day, district, battalion) cells of the window."""
    return reports.response_time_report(models.daily_rollup(stg_incidents(spark, data_dir)), AS_OF)


def district_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district over the window: volume, per-day volume, mean of cell means, delayed share."""
    return reports.district_performance(models.daily_rollup(stg_incidents(spark, data_dir)), AS_OF)


def publish_rollup_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers the rollup as a view over staging that is resolved again on every read."""
    from sirenflow.plans.views import publish_rollup_view as publish
    return publish(spark, data_dir)


# -- pages and ingest ----------------------------------------------------------
def landed_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of every status-200 page, with its position."""
    return page_source.landed_records(api_pages(spark, data_dir)).select(
        "extract_id", "page_no", "pos", "record")


def paged_scan_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract run: complete, failed or incomplete, with pages, records and first error."""
    return page_source.scan_summary(api_pages(spark, data_dir), extract_runs(spark, data_dir))


def ingest_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every complete run into a copy of raw: validate, quarantine, upsert; returns raw."""
    wh = Warehouse.scratch(spark)
    return ingest_plan.ingest(wh, api_pages(spark, data_dir), extract_runs(spark, data_dir),
                              target=raw_incidents(spark, data_dir))


def ingest_single_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily ingest of the newest complete extract run; raw as it is if there is none."""
    runs = extract_runs(spark, data_dir)
    complete = page_source.run_ends(api_pages(spark, data_dir)).where("end_status = 200")
    done = runs.join(complete, "extract_id", "left_semi")
    newest = (done if done.take(1) else runs).orderBy(F.desc("started_at"), F.desc("extract_id")).first()["extract_id"]
    wh = Warehouse.scratch(spark)
    return ingest_plan.ingest_single_run(wh, api_pages(spark, data_dir), runs, newest,
                                         target=raw_incidents(spark, data_dir))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid records of complete runs with their text and reasons, to fix and replay."""
    v = ingest_plan.validated_records(api_pages(spark, data_dir), extract_runs(spark, data_dir))
    return ingest_plan.rejected_records(v)


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed record typed and validated, with the failing fields."""
    from sirenflow.operators.validation import validate
    from sirenflow.schema import RECORD_FIELDS
    recs = page_source.landed_records(api_pages(spark, data_dir))
    v = validate(recs, "load", keep=["extract_id", "page_no", "pos"])
    return v.select("extract_id", "page_no", "pos", "valid", "errors", *RECORD_FIELDS)


def validate_records_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation under the strict profile (date required, WKT points)."""
    from sirenflow.operators.validation import validate
    recs = page_source.landed_records(api_pages(spark, data_dir))
    v = validate(recs, "strict", keep=["extract_id", "page_no", "pos"])
    return v.select("extract_id", "page_no", "pos", "valid", "errors", "incident_number", "id",
                    "incident_date", "point", "data_loaded_at")


def bulk_load_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records appended unmerged, in files of at most 10,000 rows, and read back."""
    from sirenflow.schema import RECORD_FIELDS
    wh = Warehouse.scratch(spark)
    out = ingest_plan.bulk_load(wh, api_pages(spark, data_dir), extract_runs(spark, data_dir),
                                loaded_at=ingest_plan.DEFAULT_BULK_LOADED_AT)
    if out is None:
        from sirenflow.plans.ingest import BULK_SCHEMA
        return spark.createDataFrame([], BULK_SCHEMA)
    return out.select("extract_id", "page_no", "pos", *RECORD_FIELDS, "_loaded_at")



# -- analytics over staging and raw --------------------------------------------
def hourly_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and response by weekday and hour of the alarm, for staffing."""
    return analytics.hourly_weekday_profile(stg_incidents(spark, data_dir))


def monthly_district_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly units per district with the change from the previous calendar month."""
    return analytics.monthly_district_trend(stg_incidents(spark, data_dir))


def rolling_7day_district_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled daily units per district with a trailing seven-day total."""
    return analytics.rolling_7day_district_volume(stg_incidents(spark, data_dir))


def district_month_delay_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts ranked within each month by their share of delayed responses."""
    return analytics.district_month_delay_rank(stg_incidents(spark, data_dir))


def battalion_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile response per battalion."""
    return analytics.battalion_response_percentiles(stg_incidents(spark, data_dir))


def station_area_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, incidents and committed hours per station area."""
    return analytics.station_area_workload(stg_incidents(spark, data_dir))


def repeat_address_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 addresses with the most distinct incidents."""
    return analytics.repeat_address_top(stg_incidents(spark, data_dir))


def multi_unit_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents that drew two or more units, with battalions and arrival spread."""
    return analytics.multi_unit_incidents(stg_incidents(spark, data_dir))


def publication_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from incident to publication and to warehouse load, as a distribution."""
    return analytics.publication_lag_profile(raw_incidents(spark, data_dir))


def weekend_weekday_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response per quarter on weekends and weekdays via the fact and the calendar."""
    return analytics.weekend_weekday_response(stg_incidents(spark, data_dir), AS_OF)


def neighborhood_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, share of units and mean response per neighborhood."""
    return analytics.neighborhood_distribution(stg_incidents(spark, data_dir))


def district_quiet_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """District-days without any incident between two dates."""
    return analytics.district_quiet_days(stg_incidents(spark, data_dir))


def point_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per 0.01-degree cell from the stored point text."""
    return analytics.point_grid_density(stg_incidents(spark, data_dir))


def first_arriving_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incident: the first unit on scene and the time from first alarm."""
    return analytics.first_arriving_unit(stg_incidents(spark, data_dir))


def response_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """District-days whose mean response is far above the previous four weeks."""
    return analytics.response_anomaly_days(stg_incidents(spark, data_dir))


def address_incident_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of incidents at one address, each within 24 hours of the previous."""
    return analytics.address_incident_chains(stg_incidents(spark, data_dir))


def near_duplicate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident numbers probably reporting one event, linked transitively."""
    return analytics.near_duplicate_incidents(stg_incidents(spark, data_dir))


def longest_incidents_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five longest unit responses per district."""
    return analytics.longest_incidents_per_district(stg_incidents(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, distinct values and bounds of every raw column."""
    return analytics.column_profile(raw_incidents(spark, data_dir))


def text_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension values that differ only in case or surrounding spaces."""
    return analytics.text_variant_report(raw_incidents(spark, data_dir))


def daily_citywide_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per day for the whole city."""
    return analytics.daily_citywide_summary(stg_incidents(spark, data_dir))


def fact_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows by why they do or do not find a calendar day."""
    return analytics.fact_date_coverage(stg_incidents(spark, data_dir), AS_OF)


def point_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored point text read back into longitude and latitude."""
    return analytics.point_parse(raw_incidents(spark, data_dir))


# -- audits and merges ----------------------------------------------------------
def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique-id and required-column checks of raw and staging."""
    return audit.constraint_audit({"raw_incidents": raw_incidents(spark, data_dir),
                                   "stg_incidents": stg_incidents(spark, data_dir)})


def staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids missing on either side, and staged rows that differ from raw."""
    return audit.reconcile(raw_incidents(spark, data_dir), stg_incidents(spark, data_dir))


def load_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The marks incremental models compare against, and raw rows after them."""
    return audit.load_high_water_marks(raw_incidents(spark, data_dir), stg_incidents(spark, data_dir))


# The cut between target and batch, and the batch's load stamp, of the
# upsert and keyed-replace jobs over the stored tables.
UPSERT_CUT = "2025-12-01 00:00:00"
UPSERT_LOADED_AT = "2026-01-01 00:00:00"
REPLACE_CUT = "2025-12-10 00:00:00"


def upsert_first_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows loaded before the cut as target; later staging then raw rows as the batch."""
    from sirenflow.functions.timecalc import ntz_literal
    from sirenflow.operators.merge import upsert_first_payload as upsert
    from sirenflow.schema import RAW_COLUMNS
    raw = raw_incidents(spark, data_dir)
    stg = stg_incidents(spark, data_dir)
    cut = ntz_literal(UPSERT_CUT)
    target = raw.where(F.col("_loaded_at") < cut).dropDuplicates(["id"])
    batch = (stg.where(F.col("_loaded_at") >= cut).select(*RAW_COLUMNS).withColumn("_src", F.lit(0))
             .unionByName(raw.where(F.col("_loaded_at") >= cut).select(*RAW_COLUMNS).withColumn("_src", F.lit(1))))
    return upsert(target, batch, key="id", order=F.struct("_loaded_at", "_src", "id"),
                  update_columns=["data_loaded_at"], loaded_at=UPSERT_LOADED_AT, columns=RAW_COLUMNS)


def keyed_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging with raw rows loaded from 2025-12-10 replacing rows by id."""
    from sirenflow.functions.timecalc import ntz_literal
    from sirenflow.operators.merge import keyed_replace as replace
    from sirenflow.schema import STAGING_COLUMNS
    batch = (raw_incidents(spark, data_dir).where(F.col("_loaded_at") >= ntz_literal(REPLACE_CUT))
             .select(*STAGING_COLUMNS).dropDuplicates(["id"]))
    return replace(stg_incidents(spark, data_dir), batch, "id")


def staging_table_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the empty scratch table shaped like raw (twice: the second call keeps it)."""
    raw = raw_incidents(spark, data_dir)
    wh = Warehouse.scratch(spark)
    wh.create_namespaces()
    wh.create_if_absent("raw", "fire_incidents_staging", raw.schema)
    wh.create_if_absent("raw", "fire_incidents_staging", raw.schema)
    return wh.read("raw", "fire_incidents_staging", schema=raw.schema)


def clustered_fact_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact written by month, sorted by district, battalion and date; read back."""
    from sirenflow.plans.refresh import write_clustered_fact
    wh = Warehouse.scratch(spark)
    wh.create_namespaces()
    return write_clustered_fact(wh, models.incident_fact(stg_incidents(spark, data_dir), AS_OF))


def refresh_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging refresh, calendar, fact and rollup written in order; row count per table."""
    from sirenflow.plans.refresh import refresh_models as refresh
    wh = Warehouse.scratch(spark)
    return refresh(wh, raw_incidents(spark, data_dir), AS_OF, staging=stg_incidents(spark, data_dir))


def daily_refresh_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, refresh every model, write both reports; returns the district report."""
    from sirenflow.plans.refresh import daily_refresh
    wh = Warehouse.scratch(spark)
    return daily_refresh(wh, api_pages(spark, data_dir), extract_runs(spark, data_dir), AS_OF,
                         raw=raw_incidents(spark, data_dir), staging=stg_incidents(spark, data_dir))


# -- page-level reports -------------------------------------------------------
def lookback_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records dated on or after their run's lookback bound."""
    return page_reports.lookback_filter(api_pages(spark, data_dir), extract_runs(spark, data_dir))


def extract_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: newest times, lag behind the run, out-of-window and undated records."""
    return page_reports.extract_freshness(api_pages(spark, data_dir), extract_runs(spark, data_dir))


def point_repr_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each present point rendered as the raw table stores it."""
    return page_reports.point_repr_text(api_pages(spark, data_dir))


def point_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each object point rendered as WKT from its first two coordinates."""
    return page_reports.point_wkt(api_pages(spark, data_dir))


def unknown_fields_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields the API sent that the schema does not know, by JSON kind."""
    return page_reports.unknown_fields_report(api_pages(spark, data_dir))


def page_overlap_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids delivered more than once within one run."""
    return page_reports.page_overlap_duplicates(api_pages(spark, data_dir))


def lost_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-sent values the first-payload upsert would discard."""
    return page_reports.lost_corrections(api_pages(spark, data_dir), extract_runs(spark, data_dir),
                                         raw_incidents(spark, data_dir))


# -- approximate, sampled and learned -------------------------------------------
def approx_distinct_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct incidents per district and month (HLL sketches)."""
    return approx.approx_distinct_incidents(stg_incidents(spark, data_dir))


def approx_response_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate response percentiles per battalion with bounded rank error."""
    return approx.approx_response_quantiles(stg_incidents(spark, data_dir))


def heavy_hitter_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses holding at least one percent of all unit responses."""
    return approx.heavy_hitter_addresses(stg_incidents(spark, data_dir))


def stratified_incident_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent sample drawn independently in every district."""
    return approx.stratified_sample(stg_incidents(spark, data_dir))


def incident_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point locations grouped into eight hotspots by k-means."""
    return learning.incident_hotspot_clusters(stg_incidents(spark, data_dir))


def delayed_response_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out metrics of a classifier predicting delayed responses."""
    return learning.delayed_response_classifier(stg_incidents(spark, data_dir))


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next 14 days of units per district from the same weekdays of the last four weeks."""
    return learning.daily_volume_forecast(stg_incidents(spark, data_dir), AS_OF)


# -- streams over the landed pages --------------------------------------------
# Minutes of fetching that a delivery of landed pages spans at least.
DELIVERY_MINUTES = 4


def _stream_setup(spark: SparkSession, data_dir: str, least_minutes: int = DELIVERY_MINUTES):
    """A new warehouse, its landing and checkpoint folders, and the deliveries, which land as they are asked for."""
    from sirenflow.streaming.landing import deliver_pages
    wh = Warehouse.scratch(spark)
    landing = wh.root + "/landing/api_pages"
    return wh, landing, wh.root + "/_checkpoints", deliver_pages(api_pages(spark, data_dir), landing, least_minutes)


def _seeded_raw(wh: Warehouse, spark: SparkSession, data_dir: str) -> None:
    from sirenflow.schema import RAW_TABLE
    from sirenflow.sources.tables import table_path
    wh.create_namespaces()
    wh.register(*RAW_TABLE, [table_path(data_dir, "raw_incidents")])


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed pages into a copy of the raw table, catching up with each delivery."""
    from sirenflow.schema import RAW_COLUMNS, RAW_SCHEMA, RAW_TABLE
    from sirenflow.streaming.ingest_stream import run_ingest_stream
    wh, landing, ckpt, deliveries = _stream_setup(spark, data_dir)
    _seeded_raw(wh, spark, data_dir)
    for _ in deliveries:
        run_ingest_stream(spark, wh, landing, extract_runs(spark, data_dir), ckpt + "/ingest")
    return wh.read(*RAW_TABLE, schema=RAW_SCHEMA).select(*RAW_COLUMNS)


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the stream after its second batch was written, before it is committed,
    then restart it from its checkpoint and run it to the end."""
    from pyspark.errors import StreamingQueryException
    from sirenflow.schema import RAW_COLUMNS, RAW_SCHEMA, RAW_TABLE
    from sirenflow.streaming.ingest_stream import run_ingest_stream
    wh, landing, ckpt, deliveries = _stream_setup(spark, data_dir, least_minutes=1)
    _seeded_raw(wh, spark, data_dir)
    runs = extract_runs(spark, data_dir)
    for number, total in deliveries:
        if number == min(2, total):
            try:
                run_ingest_stream(spark, wh, landing, runs, ckpt + "/ingest", interrupt_after_batches=1)
            except StreamingQueryException as exc:
                if "IngestInterrupted" not in str(exc) and "stopped after batch" not in str(exc):
                    raise
        run_ingest_stream(spark, wh, landing, runs, ckpt + "/ingest")
    return wh.read(*RAW_TABLE, schema=RAW_SCHEMA).select(*RAW_COLUMNS)


def stream_first_seen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id, from the page stream: first arrival, copies and runs."""
    from sirenflow.streaming import live
    wh, landing, ckpt, deliveries = _stream_setup(spark, data_dir)
    for _ in deliveries:
        live.start_first_seen(spark, wh, landing, ckpt + "/first_seen")
    return wh.read(*live.FIRST_SEEN_TABLE, schema=live.FIRST_SEEN_SCHEMA)


def _district_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    from sirenflow.streaming import live
    wh, landing, ckpt, deliveries = _stream_setup(spark, data_dir)
    for _ in deliveries:
        live.start_district_hours(spark, wh, landing, ckpt + "/hours")
    return wh.read(*live.DISTRICT_HOURS_TABLE, schema=live.HOURS_SCHEMA)


def stream_hourly_district_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live units per district and alarm hour, each id counted once."""
    from sirenflow.streaming import live
    return live.hourly_volume(_district_hours(spark, data_dir))


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """District-hours, from the page stream, where most responses were delayed."""
    from sirenflow.streaming import live
    return live.delay_alerts(_district_hours(spark, data_dir))


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily rollup, kept current after every batch of the page stream."""
    from sirenflow.plans.refresh import ROLLUP_TABLE
    from sirenflow.streaming.ingest_stream import run_ingest_stream
    wh, landing, ckpt, deliveries = _stream_setup(spark, data_dir)
    _seeded_raw(wh, spark, data_dir)
    for _ in deliveries:
        run_ingest_stream(spark, wh, landing, lambda: extract_runs(spark, data_dir), ckpt + "/rollup", rollup=ROLLUP_TABLE)
    return wh.read(*ROLLUP_TABLE, schema=models.daily_rollup(raw_incidents(spark, data_dir)).schema)


# -- loads into a warehouse, and what the source said over time --------------------
def extract_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch, record, validate and load every run in turn; the landed pages answer the requests."""
    from sirenflow.plans.extract import Landed, extract_and_load as load
    wh = Warehouse.scratch(spark)
    _seeded_raw(wh, spark, data_dir)
    return load(wh, Landed(api_pages(spark, data_dir)), extract_runs(spark, data_dir))


def monthly_raw_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all counted runs into the raw table stored by month; one row per month, rewritten or not."""
    from sirenflow.functions import month_start
    from sirenflow.plans import monthly
    from sirenflow.schema import RAW_SCHEMA, RAW_TABLE
    wh = Warehouse.scratch(spark)
    monthly.write_by_month(wh, raw_incidents(spark, data_dir))
    before = set(wh.current(*RAW_TABLE)["paths"])
    pages, raw = api_pages(spark, data_dir), wh.read(*RAW_TABLE, schema=RAW_SCHEMA)
    valid = ingest_plan.validated_records(pages, extract_runs(spark, data_dir), dedupe_pages=False).where("valid").cache()
    merged = ingest_plan.merge_records(wh, valid, ingest_plan.default_loaded_at(raw, pages))
    valid.unpersist()
    shared = monthly.months_of(before & set(wh.current(*RAW_TABLE)["paths"]))
    sizes = wh.read(*RAW_TABLE, schema=RAW_SCHEMA).groupBy(month_start("incident_date").alias("month")).count()
    both = sizes.join(merged.months.withColumnRenamed("month", "m"), F.col("month").eqNullSafe(F.col("m")), "left")
    kept = F.coalesce(F.col("month").cast("string"), F.lit("")).isin(shared)
    return both.select("month", F.col("count").alias("row_count"), F.coalesce("inserted", F.lit(0)).alias("inserted"),
                       F.coalesce("refreshed", F.lit(0)).alias("refreshed"), (~kept).alias("rewritten"))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """After an ingest, save the quarantined records that fail only in optional fields."""
    from sirenflow.plans.quarantine import replay_quarantine
    wh = Warehouse.scratch(spark)
    runs = extract_runs(spark, data_dir)
    ingest_plan.ingest(wh, api_pages(spark, data_dir), runs, target=raw_incidents(spark, data_dir))
    return replay_quarantine(wh, runs)


def incident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every unit response that the source reported, with its validity period."""
    return history.incident_history(api_pages(spark, data_dir))


def withdrawn_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored unit responses that the newest complete runs should have returned but didn't."""
    return history.withdrawn_records(api_pages(spark, data_dir), extract_runs(spark, data_dir),
                                     raw_incidents(spark, data_dir))


def restated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rollup figures that changed between the staging table as last published and the raw table now."""
    return history.restated_cells(stg_incidents(spark, data_dir), raw_incidents(spark, data_dir))


def apply_source_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """After an ingest, take the corrections that it left out into raw, staging and the rollup; returns the rollup."""
    from sirenflow.plans import corrections
    from sirenflow.session import Scratch
    wh = Warehouse.scratch(spark)
    pages, runs = api_pages(spark, data_dir), extract_runs(spark, data_dir)
    validated = Scratch(spark).save(ingest_plan.validated_records(pages, runs, dedupe_pages=False))
    ingest_plan.ingest(wh, pages, runs, target=raw_incidents(spark, data_dir), validated=validated)
    return corrections.apply_source_corrections(wh, pages, runs, validated)


def remove_withdrawn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take responses that the source withdrew out of all four tables; one row per table tells what changed."""
    from sirenflow.plans import corrections, refresh
    from sirenflow.plans.monthly import MONTH, rollup_months
    from sirenflow.sources.tables import table_path
    wh = Warehouse.scratch(spark)
    _seeded_raw(wh, spark, data_dir)
    wh.register(*refresh.STAGING_TABLE, [table_path(data_dir, "stg_incidents")])
    refresh.write_clustered_fact(wh, models.incident_fact(stg_incidents(spark, data_dir), AS_OF), MONTH)
    rollup_months(wh, refresh.ROLLUP_TABLE, source=refresh.STAGING_TABLE)
    return corrections.remove_withdrawn(wh, api_pages(spark, data_dir), extract_runs(spark, data_dir))


def peak_committed_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most units each battalion had committed at the same time, day by day."""
    return analytics.peak_committed_units(stg_incidents(spark, data_dir))
