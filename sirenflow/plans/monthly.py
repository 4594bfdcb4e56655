"""The raw table stored by month, so that a load rewrites only months it touches.

A stored unit response keeps its payload and so its month, whatever date is
sent later. A load therefore reads the ids and dates of the whole table, which
are two of its sixteen columns, to find the months that hold received ids, and
then merges and rewrites those months alone. Files of all other months are
shared with the version before.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sirenflow.functions import month_start
from sirenflow.plans import models
from sirenflow.schema import RAW_COLUMNS, RAW_SCHEMA, RAW_TABLE
from sirenflow.session import Scratch
from sirenflow.warehouse import Warehouse

#: Names the folders of a month; it is no column of the tables.
MONTH = "_month"
#: Order of rows within the files of a month, so that filters on days skip parts of them.
SORT = ["incident_date"]


@dataclass
class MergedMonths:
    """What a load did: per month (month date, inserted long, refreshed long), and the same in sum."""

    months: DataFrame
    changed: list[dt.date | None]
    inserted: int
    refreshed: int


def months_of(paths: set[str]) -> list[str]:
    """The months, as ISO text, whose folders are among some paths; empty text for null dates."""
    found = (p.split(f"{MONTH}=", 1)[1].split("/", 1)[0] for p in paths)
    return ["" if m.startswith("__") else m for m in found]


def with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(MONTH, month_start("incident_date"))


def read_months(wh: Warehouse, table: tuple[str, str], months: list[dt.date | None], schema: T.StructType,
                before_tag: int | None = None) -> DataFrame:
    """Rows of some months; all rows of a table that isn't stored by month yet, which is then written whole."""
    if wh.current(*table, before_tag=before_tag)["partition_column"] != MONTH:
        return wh.read(*table, schema=schema, before_tag=before_tag)
    return wh.read_partitions(*table, MONTH, months, schema, before_tag=before_tag)


def write_by_month(wh: Warehouse, rows: DataFrame, tag: int | None = None, stamp: dt.datetime | None = None) -> DataFrame:
    """Write a whole raw table, one folder for each month of incident date and one for null dates."""
    return wh.write(*RAW_TABLE, with_month(rows.select(*RAW_COLUMNS)), partition_by=MONTH, sort_within=SORT,
                    by_range=True, tag=tag, stamp=stamp)


def received_ids(raw: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, stored boolean, month) of received ids: the month a stored id is in, else that of its first record.

    `ids` has one row (id, month) per received id.
    """
    stored = raw.select("id", month_start("incident_date").alias("_held"), F.lit(True).alias("_stored"))
    return ids.join(stored.join(ids.select("id"), "id", "left_semi").dropDuplicates(["id"]), "id", "left").select(
        "id", F.col("_stored").isNotNull().alias("stored"), F.when(F.col("_stored"), F.col("_held")).otherwise(
            F.col("month")).alias("month"))


def merge_by_month(wh: Warehouse, merge, received: DataFrame, tag: int | None = None,
                   stamp: dt.datetime | None = None) -> MergedMonths:
    """Merge received records into the raw table and rewrite the months that hold their ids.

    `received` has a row (id, month) per received id, `month` being that of
    its first record. `merge(rows)` returns rows of the raw table with all
    received records merged in. A table that isn't stored by month yet is
    written whole once.
    """
    raw = wh.read(*RAW_TABLE, schema=RAW_SCHEMA, before_tag=tag)
    found = Scratch(wh.spark).save(received_ids(raw, received))
    months = found.groupBy("month").agg(F.count_if(~F.col("stored")).alias("inserted"),
                                        F.count_if("stored").alias("refreshed"))
    counts = months.collect()  # one row per calendar month
    changed = [r["month"] for r in counts]
    head = wh.current(*RAW_TABLE, before_tag=tag)
    if head["partition_column"] != MONTH:
        write_by_month(wh, merge(raw), tag, stamp)
    else:
        touched = wh.read_partitions(*RAW_TABLE, MONTH, changed, RAW_SCHEMA, before_tag=tag)
        wh.replace_partitions(*RAW_TABLE, with_month(merge(touched)), MONTH, changed, SORT, by_range=True,
                              tag=tag, stamp=stamp)
    return MergedMonths(months, changed, sum(r["inserted"] for r in counts), sum(r["refreshed"] for r in counts))


def rollup_months(wh: Warehouse, table: tuple[str, str], months: list[dt.date | None] | None = None,
                  tag: int | None = None, source: tuple[str, str] = RAW_TABLE) -> DataFrame:
    """Bring the stored rollup in line with its source where months changed, or everywhere.

    Takes back all cells of those months and adds them anew, from those months
    of the raw or staging table only. Rows without a date belong to no cell. A
    rollup that isn't stored by month yet is written whole.
    """
    head = wh.current(*table, before_tag=tag)
    whole = months is None or head is None or head["partition_column"] != MONTH
    rows = wh.read(*source, schema=RAW_SCHEMA) if whole else read_months(wh, source, months, RAW_SCHEMA)
    cells = models.daily_rollup(rows)
    laid = cells.withColumn(MONTH, month_start("incident_date_id"))
    if whole:
        wh.write(*table, laid, partition_by=MONTH, tag=tag)
    else:
        wh.replace_partitions(*table, laid, MONTH, months, tag=tag)
    return wh.read(*table, schema=cells.schema)
