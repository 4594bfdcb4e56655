"""Ingest: landed pages of complete runs, validated and upserted into raw.

The upsert keeps the first payload stored for an id and refreshes only
`data_loaded_at` (last arrival's value) and `_loaded_at` (this load's stamp).
Arrival order is (run start, extract id, page number, position in page),
carried from the landed pages rather than from any row order.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sirenflow.operators.merge import upsert_first_payload
from sirenflow.operators.validation import validate
from sirenflow.plans import monthly
from sirenflow.functions import month_start
from sirenflow.schema import RAW_COLUMNS, RAW_SCHEMA, RAW_TABLE, RECORD_FIELDS
from sirenflow.sources.pages import counted_records, scan_summary
from sirenflow.warehouse import Warehouse

REJECTED_TABLE = ("raw", "rejected_records")
RUN_STATUS_TABLE = ("raw", "extract_run_status")

# Batch size of the append-only bulk load.
BULK_BATCH_ROWS = 10_000
# Load stamp of the bulk load when the caller gives none.
DEFAULT_BULK_LOADED_AT = dt.datetime(2026, 1, 1)

BULK_SCHEMA = T.StructType(
    [T.StructField("extract_id", T.LongType()), T.StructField("page_no", T.IntegerType()),
     T.StructField("pos", T.IntegerType())] + list(RAW_SCHEMA.fields))


class InvalidRecordsError(ValueError):
    """Raised in strict mode when any record of a counted run is invalid."""


def arrival_order() -> Column:
    return F.struct("started_at", "extract_id", "page_no", "pos")


def validated_records(pages: DataFrame, runs: DataFrame, dedupe_pages: bool = True) -> DataFrame:
    """Records of complete runs, validated under the load profile."""
    recs = counted_records(pages, runs, dedupe_pages=dedupe_pages)
    return validate(recs, "load",
                    keep=["extract_id", "page_no", "pos", "started_at", "since_ts", "fetched_at"])


def rejected_records(validated: DataFrame) -> DataFrame:
    return validated.where(~F.col("valid")).select(
        "extract_id", "page_no", "pos", "id", "errors", "record")


def default_loaded_at(target: DataFrame, pages: DataFrame) -> dt.datetime:
    """The newest fetch time, moved past the newest existing stamp if needed."""
    row = target.agg(F.max("_loaded_at").alias("m")).collect()[0]
    fetched = pages.agg(F.max("fetched_at").alias("m")).collect()[0]["m"]
    stamp = fetched or dt.datetime(1970, 1, 1)
    if row["m"] is not None and stamp <= row["m"]:
        stamp = row["m"] + dt.timedelta(microseconds=1)
    return stamp


def upsert_records(target: DataFrame, valid: DataFrame, loaded_at, dedupe_target: bool = True,
                   merged: DataFrame | None = None) -> DataFrame:
    """Merge valid, ordered records into the raw table (one row per id).

    A raw table written by this library holds one row per id already; only a
    table from elsewhere, which may repeat an id, needs `dedupe_target` (an
    extra aggregation over the whole table). `merged` tells what arrived in
    earlier batches, see `upsert_first_payload`. Records of several loads may
    bring their own `_loaded_at`; an id then gets that of its last record.
    """
    stamped = ["_loaded_at"] if "_loaded_at" in valid.columns else []
    batch = valid.select(*RECORD_FIELDS, *stamped, arrival_order().alias("_order"))
    base = target.select(*RAW_COLUMNS)
    if dedupe_target:
        base = base.dropDuplicates(["id"])
    return upsert_first_payload(
        base, batch, key="id", order="_order",
        update_columns=["data_loaded_at", *stamped], loaded_at=loaded_at,
        loaded_at_column=None if stamped else "_loaded_at", columns=RAW_COLUMNS, merged=merged)


def ingest(warehouse: Warehouse, pages: DataFrame, runs: DataFrame, loaded_at=None,
           strict: bool = False, target: DataFrame | None = None, validated: DataFrame | None = None) -> DataFrame:
    """Land, validate and upsert every complete run; return the new raw table.

    `validated` may hold the `validated_records` of these pages if they were
    saved before, as decoding and validating is most of the work.

    Steps: create the namespaces and the typed raw table if absent; record
    each run's outcome (failed runs contribute nothing); quarantine invalid
    records with their reasons; in strict mode, fail before writing anything
    when a record is invalid; write the merged raw table as a new version.
    """
    warehouse.create_namespaces()
    owned = target is None
    if owned:
        warehouse.create_if_absent(*RAW_TABLE, RAW_SCHEMA)
        target = warehouse.read(*RAW_TABLE, schema=RAW_SCHEMA)
    saved = validated is not None
    if not saved:
        validated = validated_records(pages, runs, dedupe_pages=False).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if strict and validated.where(~F.col("valid")).limit(1).count() > 0:
            raise InvalidRecordsError("invalid records in counted runs; nothing was written")
        if loaded_at is None:
            loaded_at = default_loaded_at(target, pages)
        warehouse.write(*RUN_STATUS_TABLE, scan_summary(pages, runs))
        warehouse.write(*REJECTED_TABLE, rejected_records(validated).dropDuplicates(
            ["extract_id", "page_no", "pos"]))
        valid = validated.where("valid")
        if owned:
            merge_records(warehouse, valid, loaded_at)
            return warehouse.read(*RAW_TABLE, schema=RAW_SCHEMA)
        return monthly.write_by_month(warehouse, upsert_records(target, valid, loaded_at), stamp=_moment(loaded_at))
    finally:
        if not saved:
            validated.unpersist()


def _moment(loaded_at) -> dt.datetime:
    return loaded_at if isinstance(loaded_at, dt.datetime) else dt.datetime.fromisoformat(str(loaded_at))


def merge_records(warehouse: Warehouse, valid: DataFrame, loaded_at, merged: DataFrame | None = None,
                  tag: int | None = None) -> monthly.MergedMonths:
    """Merge valid, ordered records into the stored raw table, rewriting only the months that hold their ids."""
    first = valid.groupBy("id").agg(F.min_by("incident_date", arrival_order()).alias("d"))
    return monthly.merge_by_month(
        warehouse, lambda rows: upsert_records(rows, valid, loaded_at, dedupe_target=False, merged=merged),
        first.select("id", month_start("d").alias("month")), tag, _moment(loaded_at))


def run_outcome(pages: DataFrame, runs: DataFrame, extract_id: int) -> str:
    row = scan_summary(pages.where(F.col("extract_id") == extract_id),
                       runs.where(F.col("extract_id") == extract_id)).collect()
    return row[0]["status"] if row else "incomplete"


def ingest_single_run(warehouse: Warehouse, pages: DataFrame, runs: DataFrame, extract_id: int,
                      loaded_at=None, target: DataFrame | None = None) -> DataFrame:
    """The daily ingest of one run. A run that did not complete fails and
    leaves the raw table unchanged."""
    warehouse.create_namespaces()
    if target is None:
        warehouse.create_if_absent(*RAW_TABLE, RAW_SCHEMA)
        target = warehouse.read(*RAW_TABLE, schema=RAW_SCHEMA)
    run_pages = pages.where(F.col("extract_id") == extract_id)
    run_rows = runs.where(F.col("extract_id") == extract_id)
    outcome = run_outcome(run_pages, run_rows, extract_id)
    warehouse.write(*RUN_STATUS_TABLE, scan_summary(run_pages, run_rows))
    if outcome != "complete":
        return target.select(*RAW_COLUMNS)
    return ingest(warehouse, run_pages, run_rows, loaded_at, target=target)


def bulk_load(warehouse: Warehouse, pages: DataFrame, runs: DataFrame, loaded_at,
              table: str = "fire_incidents_bulk") -> DataFrame | None:
    """Append valid records of complete runs, unmerged, into a new typed table.

    Files hold at most `BULK_BATCH_ROWS` rows each. With no valid record, no
    table is created and None is returned.
    """
    from sirenflow.functions.timecalc import ntz_literal
    valid = validated_records(pages, runs).where("valid")
    rows = valid.select("extract_id", "page_no", "pos", *RECORD_FIELDS,
                        ntz_literal(loaded_at).alias("_loaded_at"))
    if rows.limit(1).count() == 0:
        return None
    return warehouse.write("raw", table, rows, max_records_per_file=BULK_BATCH_ROWS)
