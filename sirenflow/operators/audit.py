"""Table audits: declared constraints, reconciliation and high-water marks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.functions.timecalc import ntz_literal
from sirenflow.schema import RAW_COLUMNS

CHECKS = ["duplicate_id", "null_id", "null_incident_number", "null_data_loaded_at", "null_loaded_at"]


class ConstraintViolation(ValueError):
    """Raised when a configured audit finds a failing check."""


def constraint_audit(tables: dict[str, DataFrame], key: str = "id") -> DataFrame:
    """Per table and check: violations and whether the check passed.

    duplicate_id counts distinct non-null keys that occur more than once;
    the other checks count NULLs of the required columns.
    """
    parts = []
    for name, df in tables.items():
        dup = (df.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1")
               .agg(F.count(F.lit(1)).alias("v")).select(F.lit(name).alias("table_name"),
                                                         F.lit("duplicate_id").alias("check"), "v"))
        nulls = df.agg(
            F.count_if(F.col(key).isNull()).alias("null_id"),
            F.count_if(F.col("incident_number").isNull()).alias("null_incident_number"),
            F.count_if(F.col("data_loaded_at").isNull()).alias("null_data_loaded_at"),
            F.count_if(F.col("_loaded_at").isNull()).alias("null_loaded_at"))
        stacked = nulls.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("check"), F.col(c).alias("v")) for c in CHECKS[1:]])).alias("s"))
        parts += [dup, stacked.select(F.lit(name).alias("table_name"), "s.check", "s.v")]
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "check", F.col("v").cast("bigint").alias("violations"),
                      (F.col("v") == 0).alias("passed"))


def assert_constraints(audit: DataFrame) -> None:
    """Fail when any check did not pass."""
    failed = audit.where(~F.col("passed")).collect()
    if failed:
        detail = ", ".join(f"{r.table_name}.{r.check}={r.violations}" for r in failed)
        raise ConstraintViolation(f"constraint checks failed: {detail}")


def reconcile(raw: DataFrame, staging: DataFrame, key: str = "id",
              columns: list[str] | None = None) -> DataFrame:
    """Ids missing on either side, and ids whose rows differ (NULL equals NULL)."""
    columns = columns or RAW_COLUMNS
    r = raw.select(*[F.col(c).alias(f"r_{c}") for c in columns]).withColumn("_r", F.lit(True))
    s = staging.select(*[F.col(c).alias(f"s_{c}") for c in columns]).withColumn("_s", F.lit(True))
    j = r.join(s, F.col(f"r_{key}") == F.col(f"s_{key}"), "full_outer")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"r_{c}").eqNullSafe(F.col(f"s_{c}")), F.lit(c)) for c in columns]))
    status = (F.when(F.col("_s").isNull(), "missing_in_staging")
              .when(F.col("_r").isNull(), "missing_in_raw")
              .when(F.size(diffs) > 0, "stale"))
    out = j.select(F.coalesce(f"r_{key}", f"s_{key}").alias(key), status.alias("status"),
                   F.when(F.col("_r") & F.col("_s"), diffs).otherwise(F.array().cast("array<string>"))
                   .alias("changed_columns"),
                   F.col("r__loaded_at").alias("raw_loaded_at"), F.col("s__loaded_at").alias("stg_loaded_at"))
    return out.where(F.col("status").isNotNull())


def load_high_water_marks(raw: DataFrame, staging: DataFrame) -> DataFrame:
    """One row: newest load stamps, newest staged date, raw rows after the mark."""
    marks = staging.agg(F.max("_loaded_at").alias("m"),
                        F.max(F.col("incident_date").cast("date")).alias("d")).collect()[0]
    mark = marks["m"]
    after = F.col("_loaded_at") > ntz_literal(mark) if mark is not None else F.lit(True)
    stg_mark = ntz_literal(mark) if mark is not None else F.lit(None).cast("timestamp_ntz")
    stg_date = (F.lit(str(marks["d"])).cast("date") if marks["d"] is not None
                else F.lit(None).cast("date"))
    return raw.agg(F.max("_loaded_at").alias("raw_max_loaded_at"),
                   F.count_if(after).alias("raw_rows_after_mark")).select(
        stg_mark.alias("stg_max_loaded_at"), "raw_max_loaded_at",
        stg_date.alias("stg_max_incident_date"),
        F.col("raw_rows_after_mark").cast("bigint"))
