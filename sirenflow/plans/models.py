"""The transform layer: staging, date dimension, incident fact, daily rollup.

Each model is a pure function from input DataFrames to the model's
DataFrame. Writing and incremental maintenance live in `sirenflow.plans.refresh`
and `sirenflow.operators.merge`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.functions import (
    day_start, mean_decimal, micros_between, round_ratio,
    seconds_between, sunday_zero_dow,
)
from sirenflow.schema import (
    CALENDAR_START, DELAY_THRESHOLD_SECONDS, FACT_COLUMNS, ROLLUP_COLUMNS, STAGING_COLUMNS,
)

# A calendar of one row per day stays far below this; it is broadcast only
# while its row count is under the bound.
MAX_BROADCAST_CALENDAR_DAYS = 200_000


def as_date(value) -> dt.date:
    """A date from a date, a time or ISO text; today (UTC) if there is none."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def staging_rebuild(raw: DataFrame) -> DataFrame:
    """The staging model built in full: all raw columns, key first, no cleaning."""
    return raw.select(*STAGING_COLUMNS)


def date_dimension(spark: SparkSession, as_of=None, start=CALENDAR_START) -> DataFrame:
    """One row per day from `start` to `as_of`, both included.

    Generated with `spark.range`, so the days are spread across tasks instead
    of exploding one row. Reversed bounds give no rows.
    """
    first = as_date(start)
    last = as_date(as_of)
    n_days = max((last - first).days + 1, 0)
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    return (spark.range(0, n_days, 1, numPartitions=max(1, min(8, n_days // 2000 + 1)))
            .select(d.alias("date_id"))
            .select(
                "date_id",
                F.year("date_id").alias("year"),
                F.month("date_id").alias("month"),
                F.dayofmonth("date_id").alias("day"),
                F.quarter("date_id").alias("quarter"),
                sunday_zero_dow("date_id").alias("day_of_week"),
                sunday_zero_dow("date_id").isin(0, 6).alias("is_weekend"),
            ))


def calendar_days(as_of=None, start=CALENDAR_START) -> int:
    return max((as_date(as_of) - as_date(start)).days + 1, 0)


def fact_rows(staging: DataFrame) -> DataFrame:
    """The fact's own columns, before the calendar parts are attached."""
    return staging.select(
        F.col("id").alias("incident_id"),
        "incident_number",
        F.col("incident_date").cast("date").alias("incident_date_id"),
        "battalion",
        "supervisor_district",
        "neighborhood_district",
        seconds_between("alarm_dttm", "arrival_dttm").alias("response_time_seconds"),
        seconds_between("alarm_dttm", "close_dttm").alias("total_time_seconds"),
    )


def incident_fact(staging: DataFrame, as_of=None, dates: DataFrame | None = None) -> DataFrame:
    """One row per staged unit response with response and total times.

    Calendar parts come from a left join to the date dimension, so undated,
    pre-2000 and future-dated rows keep their row with NULL year, month and
    quarter. The dimension has one row per calendar day, a size fixed by the
    parameters and not by the data, so it is broadcast when under the bound.
    """
    spark = staging.sparkSession
    if dates is None:
        dates = date_dimension(spark, as_of)
        n_days = calendar_days(as_of)
    else:
        n_days = MAX_BROADCAST_CALENDAR_DAYS
    cal = dates.select(F.col("date_id"), "year", "month", "quarter")
    if n_days < MAX_BROADCAST_CALENDAR_DAYS:
        cal = F.broadcast(cal)
    facts = fact_rows(staging)
    return (facts.join(cal, facts["incident_date_id"] == cal["date_id"], "left")
            .select(*FACT_COLUMNS))


def _rollup_aggregates(rows: DataFrame, keys: list) -> DataFrame:
    us = micros_between("alarm_dttm", "arrival_dttm")
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_incidents"),
        F.sum(us.cast("decimal(38,0)")).alias("_sum_us"),
        F.count(us).alias("_n_resp"),
        F.count_if(us > DELAY_THRESHOLD_SECONDS * 1_000_000).alias("delayed_responses"),
    )


def rollup_cells(staging: DataFrame) -> DataFrame:
    """Staging rows that belong to a rollup cell (date, district and battalion set)."""
    return staging.where(
        F.col("incident_date").isNotNull()
        & F.col("supervisor_district").isNotNull()
        & F.col("battalion").isNotNull())


def daily_rollup(staging: DataFrame) -> DataFrame:
    """Daily rollup by (day, district, battalion).

    The grouping keys have a few thousand values a year, so the partial
    aggregate on each task collapses its rows before the shuffle; a skewed
    battalion costs nothing extra. The mean is exact: integer microseconds
    summed as decimal and rounded once, half away from zero, to 10 places.
    """
    agg = _rollup_aggregates(
        rollup_cells(staging),
        [day_start("incident_date").alias("incident_date_id"), "supervisor_district", "battalion"])
    mean = mean_decimal(F.col("_sum_us"), F.col("_n_resp") * F.lit(1_000_000), 10, 22)
    return agg.select(
        "incident_date_id", "supervisor_district", "battalion", "total_incidents",
        mean.alias("avg_response_time_seconds"),
        "delayed_responses",
        round_ratio(F.col("delayed_responses") * 100, F.col("total_incidents"), 2)
        .alias("delayed_response_percentage"),
    ).select(*ROLLUP_COLUMNS)
