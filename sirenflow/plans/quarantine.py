"""Second chance for quarantined records: those that fail only in optional fields."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirenflow.functions import month_start
from sirenflow.functions.timecalc import ntz_literal
from sirenflow.operators.merge import high_water_mark
from sirenflow.operators.validation import validate
from sirenflow.plans import monthly
from sirenflow.plans.ingest import REJECTED_TABLE, arrival_order
from sirenflow.schema import RAW_COLUMNS, RAW_SCHEMA, RAW_TABLE, RECORD_FIELDS, REQUIRED_FIELDS
from sirenflow.session import Scratch
from sirenflow.warehouse import Warehouse


def replay_quarantine(wh: Warehouse, runs: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Add saved records to the raw table; returns what became of each quarantined one.

    `nulled_fields` are its failing optional fields, which are null in the raw
    table. Without id, incident number or publication time a record is
    `unusable` and stays in the quarantine. One whose id is stored changes
    nothing (`already_stored`); of several with the same new id the first to
    arrive is `added`. So a second replay adds nothing.
    """
    held = wh.read(*REJECTED_TABLE)
    raw = wh.read(*RAW_TABLE, schema=RAW_SCHEMA)
    place = ["extract_id", "page_no", "pos"]
    again = validate(held.join(runs.select("extract_id", "started_at"), "extract_id", "left").drop("errors", "id"),
                     keep=[*place, "started_at"])
    required = F.array(*map(F.lit, REQUIRED_FIELDS))
    known = raw.select("id", F.lit(True).alias("_stored"))
    usable = ~F.arrays_overlap("errors", required)
    # Only records that could be saved compete for being the first with their id.
    turn = F.row_number().over(Window.partitionBy("id", usable).orderBy(arrival_order()))
    outcome = (F.when(~usable, "unusable").when(F.col("_stored") | (turn > 1), "already_stored").otherwise("added"))
    told = Scratch(wh.spark).save(again.join(known, "id", "left").select(
        *place, *RECORD_FIELDS, "record", "errors", F.array_except("errors", required).alias("nulled_fields"),
        outcome.alias("outcome")))
    added = told.where("outcome = 'added'")
    if loaded_at is None:
        newest = high_water_mark(raw, "_loaded_at")
        loaded_at = max(dt.datetime.now(), newest + dt.timedelta(microseconds=1)) if newest else dt.datetime.now()
    rows = added.select(*RECORD_FIELDS, ntz_literal(loaded_at).alias("_loaded_at")).select(*RAW_COLUMNS)
    monthly.merge_by_month(wh, lambda stored: stored.select(*RAW_COLUMNS).unionByName(rows),
                           added.select("id", month_start("incident_date").alias("month")), stamp=loaded_at)
    wh.write(*REJECTED_TABLE, told.where("outcome = 'unusable'").select(*place, "id", "errors", "record"))
    return told.select(*place, "id", "nulled_fields", "outcome")
