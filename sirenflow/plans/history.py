"""What the source said over time: versions of each response, withdrawn ones, and restated figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirenflow.functions.jsonvalues import is_string
from sirenflow.functions.timecalc import ntz_literal
from sirenflow.operators.validation import parse_fields, validate
from sirenflow.plans import models
from sirenflow.schema import RECORD_FIELDS
from sirenflow.sources.pages import counted_records, distinct_pages, landed_records, scan_summary

#: What a version consists of.
PAYLOAD = [f for f in RECORD_FIELDS if f not in ("id", "data_loaded_at")]
CELL = ["incident_date_id", "supervisor_district", "battalion"]
FIGURES = ["total_incidents", "avg_response_time_seconds", "delayed_responses"]


def incident_history(pages: DataFrame) -> DataFrame:
    """One row per id and version, with the time it held and how often it was sent.

    Records count from all runs, failed ones too. Equal neighbours in arrival
    order are one version; a return to earlier values is a new one. All
    records of one id meet in one task, and an id gets at most a few a run.
    """
    records = validate(landed_records(pages), keep=["extract_id", "page_no", "pos", "fetched_at"]).where("valid")
    by_id = Window.partitionBy("id").orderBy("fetched_at", "extract_id", "page_no", "pos")
    payload = F.struct(*PAYLOAD)
    steps = records.select("id", "fetched_at", "extract_id", "page_no", "pos", payload.alias("p")).select(
        "*", F.lag("p").over(by_id).alias("before"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"p.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in PAYLOAD]))
    starts = F.col("before").isNull() | (F.size(changed) > 0)
    numbered = steps.withColumn("changed_fields", F.when(F.col("before").isNull(), F.array().cast("array<string>"))
                                .otherwise(changed)).withColumn(
        "version", F.sum(F.when(starts, 1).otherwise(0)).over(by_id).cast("int"))
    order = F.struct("fetched_at", "extract_id", "page_no", "pos")
    versions = numbered.groupBy("id", "version").agg(
        F.min("fetched_at").alias("valid_from"), F.min_by("changed_fields", order).alias("changed_fields"),
        F.count("*").alias("times_sent"), F.min_by("p", order).alias("p"))
    until = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return versions.select("id", "version", "valid_from", until.alias("valid_to"), "changed_fields", "times_sent", "p.*")


def newest_runs(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """The complete runs that started on the latest day that has one."""
    complete = scan_summary(pages, runs).where("status = 'complete'").select("extract_id")
    done = runs.join(complete, "extract_id").withColumn("_day", F.to_date("started_at"))
    last = done.agg(F.max("_day").alias("_day"))
    return done.join(F.broadcast(last), "_day").drop("_day")


def delivered_fields(pages: DataFrame, of_runs: DataFrame) -> DataFrame:
    """Every record that some complete runs sent, valid or not, with its parsed fields in `_f`."""
    own = distinct_pages(pages).join(of_runs.select("extract_id"), "extract_id", "left_semi")
    return parse_fields(counted_records(own, dedupe_pages=False))


def withdrawn_records(pages: DataFrame, runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Raw rows that the newest runs should have returned but didn't.

    Together these runs cover everything dated from their latest lookback
    bound on that was stored before the first of them began. Rows without a
    date are never expected.
    """
    newest = newest_runs(pages, runs).select("extract_id", "started_at", "since_ts").cache()
    out = ["id", "incident_number", "incident_date", "data_loaded_at", "_loaded_at"]
    bounds = newest.agg(F.max("since_ts").alias("since"), F.min("started_at").alias("began")).first()
    if bounds["since"] is None:
        return raw.select(*out).limit(0)
    expected = raw.where((F.col("incident_date") >= ntz_literal(bounds["since"]))
                         & (F.col("_loaded_at") < ntz_literal(bounds["began"])))
    records = delivered_fields(pages, newest).where(is_string(F.col("_f.id")))
    delivered = records.select(F.variant_get(F.col("_f.id"), "$", "string").alias("id"))
    return expected.select(*out).join(delivered, "id", "left_anti")


def restated_cells(published: DataFrame, now: DataFrame) -> DataFrame:
    """Rollup cells whose figures differ between two staging tables, with both sides' values."""
    sides = [models.daily_rollup(rows).select(*CELL, *(F.col(f).alias(f"{side}_{f}") for f in FIGURES))
             for side, rows in (("old", published), ("new", now))]
    both = sides[0].join(sides[1], CELL, "full_outer")
    change = (F.when(F.col("old_total_incidents").isNull(), "added").when(F.col("new_total_incidents").isNull(), "removed")
              .when(~F.struct(*(f"old_{f}" for f in FIGURES)).eqNullSafe(F.struct(*(
                  F.col(f"new_{f}").alias(f"old_{f}") for f in FIGURES))), "changed"))
    return both.withColumn("change", change).where("change is not null").select(
        *CELL, "change", *(f"{side}_{f}" for f in FIGURES for side in ("old", "new")))

