"""The two reports over the daily rollup, and the window both read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.functions import round_ratio, unscaled
from sirenflow.functions.timecalc import ntz_literal
from sirenflow.plans.models import as_date
from sirenflow.schema import REPORT_LOOKBACK_DAYS

# The response-time report keeps this many rows overall.
REPORT_ROW_LIMIT = 100


def report_window(rollup: DataFrame, as_of=None, days: int = REPORT_LOOKBACK_DAYS) -> DataFrame:
    """Cells dated on or after `as_of` minus `days`, with no upper bound.

    The bound is a literal, so it reaches the Parquet scan of a stored rollup.
    """
    opens = dt.datetime.combine(as_date(as_of) - dt.timedelta(days=days), dt.time())
    return rollup.where(F.col("incident_date_id") >= ntz_literal(opens))


def response_time_report(rollup: DataFrame, as_of=None, limit: int = REPORT_ROW_LIMIT) -> DataFrame:
    """The newest and busiest cells of the window, rounded to two places.

    Each cell is already one (day, district, battalion), so no regrouping is
    needed. Sorting then limiting plans as a single top-k.
    """
    cells = report_window(rollup, as_of)
    return (cells.select(
        F.col("incident_date_id").alias("day"),
        "supervisor_district", "battalion", "total_incidents",
        round_ratio(unscaled("avg_response_time_seconds", 10), F.lit(10 ** 10), 2)
        .alias("avg_response_time_seconds"),
        round_ratio(F.col("delayed_responses") * 100, F.col("total_incidents"), 2)
        .alias("delayed_response_percentage"),
    ).orderBy(F.desc("day"), F.desc("total_incidents"),
              F.asc("supervisor_district"), F.asc("battalion"))
        .limit(limit))


def district_performance(rollup: DataFrame, as_of=None) -> DataFrame:
    """Per district over the window: volume, per-day volume, mean of cell means.

    The response mean is the unweighted mean of the non-null cell means,
    computed exactly from their 10-place values.
    """
    cells = report_window(rollup, as_of).where(F.col("supervisor_district").isNotNull())
    g = cells.groupBy("supervisor_district").agg(
        F.sum("total_incidents").alias("total_incidents"),
        F.count_distinct("incident_date_id").alias("_days"),
        F.sum(unscaled("avg_response_time_seconds", 10)).alias("_sum_mean"),
        F.count("avg_response_time_seconds").alias("_n_mean"),
        F.sum("delayed_responses").alias("_delayed"),
    )
    return (g.select(
        "supervisor_district",
        F.col("total_incidents").cast("bigint").alias("total_incidents"),
        round_ratio("total_incidents", "_days", 2).alias("avg_daily_incidents"),
        round_ratio(F.col("_sum_mean"), F.col("_n_mean") * F.lit(10 ** 10), 2)
        .alias("avg_response_time_seconds"),
        round_ratio(F.col("_delayed") * 100, F.col("total_incidents"), 2)
        .alias("delayed_response_percentage"),
    ).orderBy(F.desc("total_incidents"), F.asc("supervisor_district")))
