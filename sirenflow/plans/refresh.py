"""The transform run: models written in dependency order, and the daily run.

    raw -> staging -+-> incident fact <- date dimension
                    +-> daily rollup -+-> response-time report
                                      +-> district report

Raw, staging and mart tables live in separate namespaces of one warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.functions import month_start
from sirenflow.operators.audit import assert_constraints, constraint_audit
from sirenflow.plans import incremental, models, reports
from sirenflow.plans.ingest import ingest
from sirenflow.plans.monthly import MONTH
from sirenflow.schema import RAW_SCHEMA, RAW_TABLE, STAGING_SCHEMA
from sirenflow.warehouse import Warehouse

STAGING_TABLE = ("staging", "stg_fire_incidents")
DATE_TABLE = ("mart", "dim_date")
FACT_TABLE = ("mart", "fact_incidents")
ROLLUP_TABLE = ("mart", "fact_incident_aggregations")
RESPONSE_REPORT_TABLE = ("mart", "response_time_analysis")
DISTRICT_REPORT_TABLE = ("mart", "district_performance")


def write_clustered_fact(wh: Warehouse, fact: DataFrame, folder: str = "incident_month") -> DataFrame:
    """Write the fact partitioned by incident month, sorted by district, battalion
    and date within files; a filter on month prunes folders and one on district
    skips row groups by their statistics. A `folder` column whose name begins with
    an underscore is no column of the table."""
    laid = fact.withColumn(folder, month_start("incident_date_id"))
    return wh.write(*FACT_TABLE, laid, partition_by=folder,
                    sort_within=["supervisor_district", "battalion", "incident_date_id"], by_range=True)


def refresh_models(wh: Warehouse, raw: DataFrame | None = None, as_of=None,
                   staging: DataFrame | None = None, enforce: bool = False) -> DataFrame:
    """Run staging refresh, date dimension, incident fact and rollup; write each.

    `raw` and `staging` default to the warehouse's tables. The fact is built
    in full on the first run and extended by incident date afterwards.
    With `enforce`, a repeated key or a missing required value in raw stops
    the refresh before anything is written.
    Returns (model, row_count) for every table written.
    """
    spark = wh.spark
    wh.create_namespaces()
    if raw is None:
        wh.create_if_absent(*RAW_TABLE, RAW_SCHEMA)
        raw = wh.read(*RAW_TABLE, schema=RAW_SCHEMA)
    if enforce:
        assert_constraints(constraint_audit({"raw": raw}))
    as_of = models.as_date(as_of)
    if staging is None:
        staging = wh.read_or_none(*STAGING_TABLE, schema=STAGING_SCHEMA)
    stg = wh.write(*STAGING_TABLE, incremental.staging_refresh(raw, staging))
    dates = wh.write(*DATE_TABLE, models.date_dimension(spark, as_of))
    old_fact = wh.read_or_none(*FACT_TABLE)
    if old_fact is None:
        fact_df = models.incident_fact(stg, as_of)
    else:
        fact_df = incremental.fact_incremental(stg, as_of, target=old_fact)
    fact = write_clustered_fact(wh, fact_df, MONTH)
    rollup = wh.write(*ROLLUP_TABLE, models.daily_rollup(stg))
    counts = [("stg_fire_incidents", stg.count()), ("dim_date", dates.count()),
              ("fact_incidents", fact.count()), ("fact_incident_aggregations", rollup.count())]
    return spark.createDataFrame(counts, "model string, row_count bigint")


def daily_refresh(wh: Warehouse, pages: DataFrame, runs: DataFrame, as_of=None,
                  raw: DataFrame | None = None, staging: DataFrame | None = None,
                  loaded_at=None, enforce: bool = False) -> DataFrame:
    """Ingest new extracts, refresh all models, then write both reports.

    Without `as_of`, reports look back from today. Returns the district report.
    """
    as_of = models.as_date(as_of)
    new_raw = ingest(wh, pages, runs, loaded_at=loaded_at, target=raw)
    refresh_models(wh, new_raw, as_of, staging=staging, enforce=enforce)
    rollup = wh.read(*ROLLUP_TABLE)
    wh.write(*RESPONSE_REPORT_TABLE, reports.response_time_report(rollup, as_of))
    return wh.write(*DISTRICT_REPORT_TABLE, reports.district_performance(rollup, as_of)).orderBy(
        F.desc("total_incidents"), F.asc("supervisor_district"))
