"""Incremental maintenance of staging, the incident fact and the daily rollup.

Staging and the fact compare new rows with a high-water mark of the table
they extend. The mark is resolved to a literal first, so the comparison
reaches the Parquet scan and only new files' row groups are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.functions import day_start
from sirenflow.functions.timecalc import ntz_literal
from sirenflow.operators.merge import after_mark, high_water_mark, keyed_replace
from sirenflow.plans import models
from sirenflow.schema import STAGING_COLUMNS

# Default split between the stand-in old table and the new rows.
DEFAULT_SPLIT = "2025-12-01 00:00:00"


def staging_refresh(raw: DataFrame, staging: DataFrame | None) -> DataFrame:
    """Copy raw rows loaded after staging's newest load stamp, replacing by id.

    Rows at or below the mark are not read, even if their id is missing
    from staging. An empty or absent staging table takes every raw row.
    """
    mark = None if staging is None else high_water_mark(staging, "_loaded_at")
    delta = after_mark(raw, "_loaded_at", mark).select(*STAGING_COLUMNS).dropDuplicates(["id"])
    if staging is None or mark is None:
        return delta
    return keyed_replace(staging.select(*STAGING_COLUMNS), delta, "id")


def _split_staging(staging: DataFrame, split):
    old = staging.where(F.col("_loaded_at") < ntz_literal(split))
    return old


def fact_incremental(staging: DataFrame, as_of=None, split=DEFAULT_SPLIT,
                     target: DataFrame | None = None) -> DataFrame:
    """Extend the fact with rows dated strictly after its newest date.

    Same-day, earlier-dated and undated newer rows are missed, exactly as a
    date high-water mark does; `fact_incremental_gap` lists them. Without
    `target`, the stand-in target is the fact over rows loaded before `split`.
    """
    if target is None:
        target = models.incident_fact(_split_staging(staging, split), as_of)
    mark = high_water_mark(target, "incident_date_id")
    fresh = models.incident_fact(staging, as_of)
    if mark is None:
        # An empty target is a first run; a target with only undated rows
        # has no mark that any date can pass.
        return fresh if target.limit(1).count() == 0 else target
    admitted = after_mark(fresh, "incident_date_id", mark)
    return keyed_replace(target, admitted, "incident_id")


def fact_incremental_by_load(staging: DataFrame, as_of=None, split=DEFAULT_SPLIT,
                             target: DataFrame | None = None,
                             target_staging: DataFrame | None = None) -> DataFrame:
    """Extend the fact by load stamp, so late, same-day and undated rows arrive.

    The mark is the newest `_loaded_at` among the staging rows the target
    was built from.
    """
    if target is None:
        target_staging = _split_staging(staging, split)
        target = models.incident_fact(target_staging, as_of)
    mark = high_water_mark(target_staging, "_loaded_at") if target_staging is not None else None
    if mark is None:
        return models.incident_fact(staging, as_of)
    admitted = models.incident_fact(after_mark(staging, "_loaded_at", mark), as_of)
    return keyed_replace(target, admitted, "incident_id")


def fact_incremental_gap(staging: DataFrame, as_of=None, split=DEFAULT_SPLIT) -> DataFrame:
    """Staged rows the date-based incremental fact misses, with the reason."""
    target = models.incident_fact(_split_staging(staging, split), as_of)
    mark = high_water_mark(target, "incident_date_id")
    result_ids = fact_incremental(staging, as_of, split, target=target).select(
        F.col("incident_id").alias("id"))
    missing = staging.join(result_ids, "id", "left_anti")
    d = F.col("incident_date").cast("date")
    mark_lit = F.lit(str(mark)).cast("date") if mark is not None else F.lit(None).cast("date")
    reason = (F.when(d.isNull(), "null_date")
              .when(d == mark_lit, "same_day")
              .when(d < mark_lit, "earlier_date"))
    return missing.select("id", d.alias("incident_date_id"), "_loaded_at", reason.alias("reason"))


def changed_days(new_rows: DataFrame, replaced_rows: DataFrame | None = None) -> DataFrame:
    """Days whose rollup cells change: days of new rows and old days of rows they replace."""
    days = new_rows.select(day_start("incident_date").alias("incident_date_id"))
    if replaced_rows is not None:
        days = days.unionByName(replaced_rows.select(day_start("incident_date").alias("incident_date_id")))
    return days.where(F.col("incident_date_id").isNotNull()).distinct()


def rollup_for_days(staging: DataFrame, days: DataFrame) -> DataFrame:
    """Rollup cells of the given days only, aggregating only those days' rows.

    The day list has one row per calendar day touched, so it is small; the
    semi join lets adaptive execution broadcast it.
    """
    rows = staging.withColumn("_day", day_start("incident_date")).join(
        days.withColumnRenamed("incident_date_id", "_day"), "_day", "left_semi").drop("_day")
    return models.daily_rollup(rows)


def rollup_incremental(old_rollup: DataFrame, staging: DataFrame, days: DataFrame) -> DataFrame:
    """Replace every cell on a changed day with freshly computed cells; keep the rest."""
    kept = old_rollup.join(days, "incident_date_id", "left_anti")
    return kept.unionByName(rollup_for_days(staging, days))


def rollup_incremental_by_split(staging: DataFrame, split=DEFAULT_SPLIT) -> DataFrame:
    """Stand-in: old rollup over rows loaded before `split`, then changed days redone."""
    old = models.daily_rollup(_split_staging(staging, split))
    new_rows = staging.where(F.col("_loaded_at") >= ntz_literal(split))
    old_rows = _split_staging(staging, split)
    replaced = old_rows.join(new_rows.select("id"), "id", "left_semi")
    return rollup_incremental(old, staging, changed_days(new_rows, replaced))
