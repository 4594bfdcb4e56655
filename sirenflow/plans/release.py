"""Warehouse tables that readers see only if every declared constraint holds.

A release builds staging, calendar, fact and rollup from given staging rows,
stores them where no name leads, and checks keys and required columns of all
four. Only then do the names change, for all four tables by one write.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.plans import models
from sirenflow.schema import STAGING_COLUMNS
from sirenflow.warehouse import Warehouse


@dataclass(frozen=True)
class Constraints:
    """The key of a table, unique and never null, and further columns that are never null."""

    key: tuple[str, ...]
    required: tuple[str, ...] = ()


DECLARED = {
    ("staging", "stg_fire_incidents"): Constraints(("id",), ("incident_number", "data_loaded_at", "_loaded_at")),
    ("mart", "dim_date"): Constraints(("date_id",)),
    ("mart", "fact_incidents"): Constraints(("incident_id",)),
    ("mart", "fact_incident_aggregations"): Constraints(("incident_date_id", "supervisor_district", "battalion")),
}
OUTCOME = "table_name string, violations bigint, published boolean, row_count bigint"


class ReleaseRefused(ValueError):
    """Raised for a release that breaks a constraint; the names keep the release before."""


def violations(table: DataFrame, declared: Constraints) -> int:
    """Distinct keys that occur more than once, plus rows with a null in a key or required column."""
    absent = F.lit(False)
    for c in declared.key + declared.required:
        absent = absent | F.col(c).isNull()
    whole = F.lit(True)
    for c in declared.key:
        whole = whole & F.col(c).isNotNull()
    again = table.where(whole).groupBy(*declared.key).count().where("count > 1")
    return again.count() + table.where(absent).count()


def build(staging: DataFrame, as_of=None) -> dict[tuple[str, str], DataFrame]:
    """The four tables of a release from its staging rows."""
    staging = staging.select(*STAGING_COLUMNS)
    return dict(zip(DECLARED, (staging, models.date_dimension(staging.sparkSession, as_of),
                               models.incident_fact(staging, as_of), models.daily_rollup(staging))))


def release(wh: Warehouse, staging: DataFrame, as_of=None, strict: bool = False) -> DataFrame:
    """Build a release, check it and publish it if it breaks nothing.

    Returns (table_name, violations, published, row_count), where `row_count`
    is what the name reads afterwards, 0 if nothing was ever published. With
    `strict`, a refused release raises `ReleaseRefused`.
    """
    staged = {name: wh.stage(*name, table) for name, table in build(staging, as_of).items()}
    found = {name: violations(table, DECLARED[name]) for name, table in staged.items()}
    good = not any(found.values())
    if good:
        wh.publish(staged)
    else:
        wh.discard(staged)
        if strict:
            raise ReleaseRefused(", ".join(f"{'.'.join(n)}: {v} violations" for n, v in found.items() if v))
    named = wh.use_published() is not None
    rows = [(".".join(n), v, good, wh.spark.table(".".join(n)).count() if named else 0) for n, v in found.items()]
    return wh.spark.createDataFrame(rows, OUTCOME)
