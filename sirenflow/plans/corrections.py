"""Corrections and withdrawals of the source, taken into every warehouse table.

The upsert keeps the first payload of an id and never deletes, so both need a
job of their own. All tables are stored by month of incident date. The jobs
find the months that hold touched rows from ids and dates alone and rewrite
only those.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sirenflow.functions import month_start
from sirenflow.functions.jsonvalues import text_value
from sirenflow.plans import history, models, monthly
from sirenflow.plans.ingest import arrival_order, validated_records
from sirenflow.plans.refresh import FACT_TABLE, ROLLUP_TABLE, STAGING_TABLE
from sirenflow.schema import RAW_SCHEMA, RAW_TABLE, STAGING_SCHEMA
from sirenflow.session import Scratch
from sirenflow.warehouse import NEWEST, Warehouse

#: Raw rows that the source no longer returns, as they were last stored.
WITHDRAWN_TABLE = ("raw", "withdrawn_incidents")


def _listed(rows: DataFrame, *dates: str) -> list[dt.date | None]:
    """The months of some date columns; one value per calendar month reaches the driver."""
    months = rows.select(F.explode(F.array(*map(month_start, dates))).alias("m")).distinct()
    return [r["m"] for r in months.collect()]


# -- corrections ----------------------------------------------------------------
def apply_source_corrections(wh: Warehouse, pages: DataFrame, runs: DataFrame,
                             validated: DataFrame | None = None) -> DataFrame:
    """Give every id the payload of its last valid record; returns the rollup brought in line.

    Raw and staging rows keep both audit columns. A value that the last record
    lacks replaces a stored one by null. Rows whose id no complete run sent
    stay as they are, and a second call over the same pages writes nothing.
    Staging is built from the raw table if there is none. `validated` may hold
    the `validated_records` of these pages, for instance those of their ingest.
    """
    if not wh.exists(*STAGING_TABLE):
        _write_months(wh, STAGING_TABLE, models.staging_rebuild(wh.read(*RAW_TABLE, schema=RAW_SCHEMA)), None)
    if validated is None:
        validated = validated_records(pages, runs, dedupe_pages=False)
    latest = Scratch(wh.spark).save(validated.where("valid").groupBy("id").agg(
        F.max_by(F.struct(*history.PAYLOAD), arrival_order()).alias("_new")))
    # The rollup follows staging; raw goes last, so that a call that broke off can be repeated.
    changed = _correct(wh, STAGING_TABLE, STAGING_SCHEMA, latest)
    changed += _changed_months(wh, RAW_TABLE, RAW_SCHEMA, latest)
    rollup = monthly.rollup_months(wh, ROLLUP_TABLE, sorted(set(changed), key=str), source=STAGING_TABLE)
    _correct(wh, RAW_TABLE, RAW_SCHEMA, latest)
    return rollup


def _changed_months(wh: Warehouse, table: tuple[str, str], schema: T.StructType, latest: DataFrame) -> list:
    """The months that a table's differing rows are in, and those they move to."""
    stored = wh.read(*table, schema=schema).select("id", "incident_date")
    near = _listed(stored.join(latest.select("id"), "id", "left_semi"), "incident_date")
    rows = monthly.read_months(wh, table, near, schema).join(latest, "id")
    return _listed(rows.where(~F.struct(*history.PAYLOAD).eqNullSafe(F.col("_new"))), "incident_date", "_new.incident_date")


def _correct(wh: Warehouse, table: tuple[str, str], schema: T.StructType, latest: DataFrame) -> list:
    """Replace the payload of a table's rows; returns the months it rewrote."""
    months = _changed_months(wh, table, schema, latest)
    if months:
        rows = monthly.read_months(wh, table, months, schema).join(latest, "id", "left")
        _write_months(wh, table, rows.select(*(
            F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
            if c in history.PAYLOAD else F.col(c) for c in schema.names)), months)
    return months


def _write_months(wh: Warehouse, table: tuple[str, str], rows: DataFrame, months: list | None,
                  date: str = "incident_date") -> None:
    laid = rows.withColumn(monthly.MONTH, month_start(date))
    if months is None:
        wh.write(*table, laid, partition_by=monthly.MONTH, sort_within=[date], by_range=True)
    else:
        wh.replace_partitions(*table, laid, monthly.MONTH, months, [date], by_range=True)


# -- withdrawals ----------------------------------------------------------------
def surely_withdrawn(pages: DataFrame, runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Withdrawn rows but for those whose incident the same runs sent in a record without a usable id.

    Such a record may be the missing response.
    """
    fields = history.delivered_fields(pages, history.newest_runs(pages, runs))
    unnamed = fields.where(F.coalesce(text_value(F.col("_f.id")), F.lit("")) == "").select(
        text_value(F.col("_f.incident_number")).alias("incident_number"))
    return history.withdrawn_records(pages, runs, raw).join(unnamed, "incident_number", "left_anti")


def remove_withdrawn(wh: Warehouse, pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Take withdrawn responses out of raw, staging, fact and rollup.

    The removed raw rows stay readable as `raw.withdrawn_incidents`. Returns
    per table (table_name, removed, changed, row_count): rows whose key is
    gone, rows that are still there with other values, and rows left.
    """
    raw = wh.read(*RAW_TABLE, schema=RAW_SCHEMA)
    gone = Scratch(wh.spark).save(surely_withdrawn(pages, runs, raw).select("id").distinct())
    tables = [(STAGING_TABLE, STAGING_SCHEMA, "id", "incident_date"),
              (FACT_TABLE, wh.read(*FACT_TABLE).schema, "incident_id", "incident_date_id"),
              (RAW_TABLE, RAW_SCHEMA, "id", "incident_date")]
    held = [wh.read(*t, schema=s).select(F.col(key).alias("id"), month_start(date).alias("m"))
            for t, s, key, date in tables]
    months = [r["m"] for r in held[0].union(held[1]).union(held[2]).join(gone, "id", "left_semi").select("m").distinct().collect()]
    if months:
        _keep_removed(wh, raw.join(gone, "id", "left_semi"))
    cells = wh.read(*ROLLUP_TABLE).schema
    report = []
    # Raw goes last: what is withdrawn is found there, so a call that broke off can be repeated.
    for table, schema, key, date in tables:
        before = _stored(wh, table, schema, months)
        if months:
            _write_months(wh, table, before.rows.join(gone.select(F.col("id").alias(key)), key, "left_anti").select(
                *schema.names), months, date)
        report.append(_compared(wh, table, before, [key]))
        if table == STAGING_TABLE:
            before = _stored(wh, ROLLUP_TABLE, cells, months)
            monthly.rollup_months(wh, ROLLUP_TABLE, months, source=STAGING_TABLE)
            report.append(_compared(wh, ROLLUP_TABLE, before, history.CELL))
    return wh.spark.createDataFrame(report, "table_name string, removed bigint, changed bigint, row_count bigint")


def _keep_removed(wh: Warehouse, rows: DataFrame) -> None:
    """Add removed raw rows to those kept earlier; a repeated call adds none twice."""
    kept = wh.read_or_none(*WITHDRAWN_TABLE, schema=RAW_SCHEMA)
    if kept is not None:
        rows = rows.join(kept, ["id", "_loaded_at"], "left_anti")
    wh.write(*WITHDRAWN_TABLE, rows.select(*RAW_SCHEMA.names), append_to=NEWEST)


@dataclass
class _Stored:
    """Rows of a table before a change, and the months they are from; None means all."""

    rows: DataFrame
    months: list | None


def _stored(wh: Warehouse, table: tuple[str, str], schema: T.StructType, months: list) -> _Stored:
    by_month = wh.current(*table)["partition_column"] == monthly.MONTH
    return _Stored(monthly.read_months(wh, table, months, schema), months if by_month else None)


def _compared(wh: Warehouse, table: tuple[str, str], before: _Stored, key: list[str]) -> tuple[str, int, int, int]:
    """One line of the report; months that weren't rewritten share their files and need no comparison."""
    schema = before.rows.schema
    now = wh.read(*table, schema=schema)
    after = now if before.months is None else monthly.read_months(wh, table, before.months, schema)
    values = F.struct(*schema.names)
    found = before.rows.select(*key, values.alias("_before")).join(
        after.select(*key, values.alias("_after")).dropDuplicates(key), key, "left").agg(
        F.count_if(F.col("_after").isNull()).alias("removed"),
        F.count_if(F.col("_after").isNotNull() & ~F.col("_before").eqNullSafe(F.col("_after"))).alias("changed")).first()
    return ".".join(table), found["removed"], found["changed"], now.count()
