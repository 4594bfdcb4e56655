"""Analytical jobs over staging, raw and the models.

All aggregations are partial per task before any shuffle. Groupings whose
key can be hot (one address holds about a tenth of rows, one battalion about
a third) use operators that split the hot group: distinct counts plan as a
two-level aggregate keyed by the counted value, top-k per group applies its
limit before the shuffle, and ordered chains work on (key, week) slices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirenflow.functions import (
    micros_between, month_start, round_ratio, seconds_between, sunday_zero_dow,
)
from sirenflow.functions.points import parse_stored_point, stored_point_decimals
from sirenflow.functions.text import address_key, normal_form
from sirenflow.functions.timecalc import date_literal
from sirenflow.operators.components import components
from sirenflow.operators.quantiles import exact_quantiles
from sirenflow.operators.sessions import gap_chains
from sirenflow.plans import models
from sirenflow.schema import DELAY_THRESHOLD_SECONDS, RAW_COLUMNS

DELAY_US = DELAY_THRESHOLD_SECONDS * 1_000_000


def _resp_us():
    return micros_between("alarm_dttm", "arrival_dttm")


def _response_aggs(units_col: str = "units"):
    us = _resp_us()
    return [
        F.sum(us.cast("decimal(38,0)")).alias("_sum_us"),
        F.count(us).alias("_n_resp"),
        F.count_if(us > DELAY_US).alias("_delayed"),
    ]


def _mean_seconds_2dp():
    return round_ratio(F.col("_sum_us"), F.col("_n_resp") * F.lit(1_000_000), 2)


def _pct(num: str, den: str):
    return round_ratio(F.col(num) * 100, F.col(den), 2)


def hourly_weekday_profile(staging: DataFrame) -> DataFrame:
    """Load and response by weekday (Sunday 0) and hour of the alarm."""
    rows = staging.where(F.col("alarm_dttm").isNotNull())
    g = rows.groupBy(sunday_zero_dow("alarm_dttm").alias("day_of_week"),
                     F.hour("alarm_dttm").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("units"),
        F.count_distinct("incident_number").alias("incidents"),
        *_response_aggs())
    return g.select("day_of_week", "hour", "units", "incidents",
                    _mean_seconds_2dp().alias("avg_response_seconds"),
                    _pct("_delayed", "units").alias("delayed_pct"))


def monthly_district_trend(staging: DataFrame) -> DataFrame:
    """Monthly units per district with the change from the previous calendar month."""
    rows = staging.where(F.col("incident_date").isNotNull() & F.col("supervisor_district").isNotNull())
    g = rows.groupBy("supervisor_district", month_start("incident_date").alias("month")).agg(
        F.count(F.lit(1)).alias("units"))
    w = Window.partitionBy("supervisor_district").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_units = F.when(prev_month == F.add_months("month", -1), F.lag("units").over(w))
    g = g.withColumn("prev_units", prev_units)
    return g.select("supervisor_district", "month", "units", "prev_units",
                    round_ratio((F.col("units") - F.col("prev_units")) * 100, F.col("prev_units"), 2)
                    .alias("change_pct"))


def rolling_7day_district_volume(staging: DataFrame) -> DataFrame:
    """Daily units per district, zero-filled, with a trailing seven-day total."""
    rows = staging.where(F.col("incident_date").isNotNull() & F.col("supervisor_district").isNotNull())
    daily = rows.groupBy("supervisor_district", F.col("incident_date").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"))
    span = daily.groupBy("supervisor_district").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select("supervisor_district", F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = days.join(daily, ["supervisor_district", "day"], "left").withColumn(
        "day_units", F.coalesce("n", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("supervisor_district").orderBy("day").rowsBetween(-6, 0)
    return filled.select("supervisor_district", "day", "day_units",
                         F.sum("day_units").over(w).cast("bigint").alias("rolling_7d"))


def district_month_delay_rank(staging: DataFrame) -> DataFrame:
    """Districts ranked within each month by their share of delayed responses."""
    rows = staging.where(F.col("incident_date").isNotNull() & F.col("supervisor_district").isNotNull())
    g = rows.groupBy(month_start("incident_date").alias("month"), "supervisor_district").agg(
        F.count(F.lit(1)).alias("units"), F.count_if(_resp_us() > DELAY_US).alias("delayed"))
    ratio = F.col("delayed").cast("decimal(20,0)") / F.col("units").cast("decimal(20,0)")
    w = Window.partitionBy("month").orderBy(ratio.desc())
    return g.select("month", "supervisor_district", "units", "delayed",
                    _pct("delayed", "units").alias("delayed_pct"),
                    F.dense_rank().over(w).cast("int").alias("delay_rank"))


def battalion_response_percentiles(staging: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile per battalion."""
    vals = staging.select("battalion", _resp_us().alias("us"))
    q = exact_quantiles(vals, "battalion", "us", [0.5, 0.9])
    sec = (F.col("us").cast("decimal(24,6)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return (q.groupBy("battalion").agg(
        F.first("n").alias("n"),
        F.max(F.when(F.col("q") == 0.5, sec)).alias("p50_seconds"),
        F.max(F.when(F.col("q") == 0.9, sec)).alias("p90_seconds")))


def station_area_workload(staging: DataFrame) -> DataFrame:
    """Units, incidents and committed hours per station area (NULL is a group)."""
    total = micros_between("alarm_dttm", "close_dttm")
    ok = F.when(total >= 0, total)
    g = staging.groupBy("station_area").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_distinct("incident_number").alias("incidents"),
        F.sum(ok.cast("decimal(38,0)")).alias("_sum"),
        F.count(ok).alias("_n"),
        F.count_if(total < 0).alias("negative_totals"))
    return g.select(
        "station_area", "units", "incidents",
        F.coalesce(round_ratio(F.col("_sum"), F.lit(3600 * 1_000_000), 2), F.lit(0.0)).alias("busy_hours"),
        round_ratio(F.col("_sum"), F.col("_n") * F.lit(60 * 1_000_000), 2).alias("avg_total_minutes"),
        "negative_totals")


def _keyed_addresses(staging: DataFrame) -> DataFrame:
    k = address_key("address")
    return staging.where(F.col("address").isNotNull()).withColumn("address_key", k).where(
        F.col("address_key") != "")


def repeat_address_top(staging: DataFrame, top: int = 20) -> DataFrame:
    """The addresses with the most distinct incidents."""
    g = _keyed_addresses(staging).groupBy("address_key").agg(
        F.count_distinct("incident_number").alias("incidents"),
        F.count(F.lit(1)).alias("units"))
    best = g.orderBy(F.desc("incidents"), F.desc("units"), F.asc("address_key")).limit(top)
    w = Window.orderBy(F.desc("incidents"), F.desc("units"), F.asc("address_key"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"),
                       "address_key", "incidents", "units")


def multi_unit_incidents(staging: DataFrame) -> DataFrame:
    """Incidents with two or more unit responses."""
    g = staging.groupBy("incident_number").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_distinct("battalion").alias("battalions"),
        F.min("alarm_dttm").alias("first_alarm"),
        F.min("arrival_dttm").alias("first_arrival"),
        F.max("arrival_dttm").alias("last_arrival"))
    return g.where(F.col("units") >= 2).select(
        "incident_number", "units", "battalions", "first_alarm", "first_arrival", "last_arrival",
        seconds_between("first_arrival", "last_arrival").alias("arrival_spread_seconds"))


def publication_lag_profile(raw: DataFrame) -> DataFrame:
    """Days from incident date to publication, and the latest load after it."""
    rows = raw.where(F.col("incident_date").isNotNull())
    d0 = F.col("incident_date").cast("date")
    g = rows.groupBy(F.datediff(F.col("data_loaded_at").cast("date"), d0).cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.datediff(F.col("_loaded_at").cast("date"), d0)).cast("int").alias("load_after_days_max"))
    total = F.sum("rows").over(Window.partitionBy())
    return g.select("lag_days", "rows",
                    round_ratio(F.col("rows") * 100, total, 2).alias("share_pct"),
                    "load_after_days_max")


def weekend_weekday_response(staging: DataFrame, as_of=None) -> DataFrame:
    """Response per quarter on weekends and weekdays, via the fact and the calendar."""
    spark = staging.sparkSession
    dates = models.date_dimension(spark, as_of)
    fact = models.fact_rows(staging)
    cal = dates.select("date_id", "year", "quarter", "is_weekend")
    if models.calendar_days(as_of) < models.MAX_BROADCAST_CALENDAR_DAYS:
        cal = F.broadcast(cal)
    j = fact.join(cal, fact["incident_date_id"] == cal["date_id"], "inner")
    us = (F.col("response_time_seconds") * F.lit(1_000_000)).cast("decimal(38,0)")
    g = j.groupBy("year", "quarter", "is_weekend").agg(
        F.count(F.lit(1)).alias("units"),
        F.count("response_time_seconds").alias("with_response"),
        F.sum(us).alias("_sum_us"),
        F.count_if(F.col("response_time_seconds") > DELAY_THRESHOLD_SECONDS).alias("_delayed"))
    return g.select("year", "quarter", "is_weekend", "units", "with_response",
                    round_ratio(F.col("_sum_us"), F.col("with_response") * F.lit(1_000_000), 2)
                    .alias("avg_response_seconds"),
                    _pct("_delayed", "units").alias("delayed_pct"))


def neighborhood_distribution(staging: DataFrame) -> DataFrame:
    """Volume, share of all units and mean response per neighborhood."""
    g = staging.groupBy("neighborhood_district").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_distinct("incident_number").alias("incidents"),
        *_response_aggs())
    total = F.sum("units").over(Window.partitionBy())
    return g.select("neighborhood_district", "units", "incidents",
                    round_ratio(F.col("units") * 100, total, 2).alias("share_pct"),
                    _mean_seconds_2dp().alias("avg_response_seconds"))


DEFAULT_QUIET_START = dt.date(2025, 9, 1)
DEFAULT_QUIET_END = dt.date(2025, 12, 19)


def district_quiet_days(staging: DataFrame, start=DEFAULT_QUIET_START, end=DEFAULT_QUIET_END) -> DataFrame:
    """(district, day) pairs in [start, end] with no incident of that district.

    Each district's calendar is generated from the district row itself, so
    the output domain is districts x days without a join of the two.
    """
    districts = staging.where(F.col("supervisor_district").isNotNull()).select(
        "supervisor_district").distinct()
    days = districts.select("supervisor_district",
                            F.explode(F.sequence(date_literal(start), date_literal(end))).alias("day"))
    seen = (staging.where(F.col("supervisor_district").isNotNull() & F.col("incident_date").isNotNull())
            .select("supervisor_district", F.col("incident_date").cast("date").alias("day"))
            .where((F.col("day") >= date_literal(start)) & (F.col("day") <= date_literal(end))))
    quiet = days.join(seen, ["supervisor_district", "day"], "left_anti")
    dow = sunday_zero_dow("day")
    return quiet.select("supervisor_district", "day", dow.alias("day_of_week"),
                        dow.isin(0, 6).alias("is_weekend"))


def point_grid_density(staging: DataFrame) -> DataFrame:
    """Units per 0.01-degree cell from the stored point text (exact decimals)."""
    lon, lat = stored_point_decimals(F.col("point"))
    rows = staging.select("incident_number", _resp_us().alias("us"),
                          F.floor(lon * 100).cast("int").alias("cell_x"),
                          F.floor(lat * 100).cast("int").alias("cell_y"))
    rows = rows.where(F.col("cell_x").isNotNull() & F.col("cell_y").isNotNull())
    return rows.groupBy("cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_distinct("incident_number").alias("incidents"),
        F.count_if(F.col("us") > DELAY_US).alias("delayed"))


def first_arriving_unit(staging: DataFrame) -> DataFrame:
    """Per incident: the first unit on scene and the time from first alarm."""
    arrived = F.when(F.col("arrival_dttm").isNotNull(), F.struct("arrival_dttm", "id"))
    g = staging.groupBy("incident_number").agg(
        F.min(arrived).alias("_first"), F.min("alarm_dttm").alias("first_alarm"))
    return g.where(F.col("_first").isNotNull()).select(
        "incident_number",
        F.col("_first.id").alias("first_unit_id"),
        F.col("_first.arrival_dttm").alias("first_arrival"),
        "first_alarm",
        seconds_between("first_alarm", "_first.arrival_dttm").alias("response_seconds"))


def response_anomaly_days(staging: DataFrame, lookback_days: int = 28, min_days: int = 14,
                          sigmas: float = 3.0) -> DataFrame:
    """District-days whose mean response is far above the previous four weeks."""
    rows = staging.where(F.col("incident_date").isNotNull() & F.col("supervisor_district").isNotNull())
    us = _resp_us()
    daily = rows.groupBy("supervisor_district", F.col("incident_date").cast("date").alias("day")).agg(
        F.sum(us.cast("decimal(38,0)")).alias("_s"), F.count(us).alias("_n"))
    daily = daily.where(F.col("_n") > 0).withColumn(
        "day_mean", (F.col("_s") / F.col("_n")).cast("double") / 1e6).withColumn(
        "_dn", F.datediff("day", F.lit("1970-01-01").cast("date")))
    w = Window.partitionBy("supervisor_district").orderBy("_dn").rangeBetween(-lookback_days, -1)
    b = daily.select("supervisor_district", "day", "day_mean",
                     F.avg("day_mean").over(w).alias("baseline_mean"),
                     F.stddev_pop("day_mean").over(w).alias("baseline_std"),
                     F.count("day_mean").over(w).cast("int").alias("baseline_days"))
    return b.where((F.col("baseline_days") >= min_days)
                   & (F.col("day_mean") > F.col("baseline_mean") + sigmas * F.col("baseline_std")))


def _first_alarm_per_key(staging: DataFrame) -> DataFrame:
    rows = _keyed_addresses(staging).where(F.col("alarm_dttm").isNotNull())
    return rows.groupBy("address_key", "incident_number").agg(F.min("alarm_dttm").alias("t"))


def address_incident_chains(staging: DataFrame, gap_hours: int = 24, min_incidents: int = 3) -> DataFrame:
    """Chains of incidents at one address, each within `gap_hours` of the previous."""
    ev = _first_alarm_per_key(staging)
    chained = gap_chains(ev, "address_key", "t", gap_hours * 3600)
    g = chained.groupBy("address_key", "chain_no").agg(
        F.min("t").alias("chain_start"), F.max("t").alias("chain_end"),
        F.count(F.lit(1)).alias("incidents"))
    return g.where(F.col("incidents") >= min_incidents).select(
        "address_key", "chain_start", "chain_end", "incidents")


def near_duplicate_incidents(staging: DataFrame, window_seconds: int = 600) -> DataFrame:
    """Incident numbers probably reporting one event: same address, alarms within
    ten minutes, linked transitively across addresses."""
    ev = _first_alarm_per_key(staging)
    chained = gap_chains(ev, "address_key", "t", window_seconds)
    sized = chained.withColumn(
        "_size", F.count(F.lit(1)).over(Window.partitionBy("address_key", "chain_no")))
    linked = sized.where(F.col("_size") >= 2).select(
        "incident_number", F.concat_ws("\u0000", "address_key", F.col("chain_no").cast("string")).alias("grp"))
    labels = components(linked, "incident_number", "grp")
    size = F.count(F.lit(1)).over(Window.partitionBy("label"))
    out = labels.select("incident_number", F.col("label").alias("group_id"), size.alias("group_size"))
    return out.where(F.col("group_size") >= 2)


def longest_incidents_per_district(staging: DataFrame, top: int = 5) -> DataFrame:
    """The longest unit responses per district.

    The filter on the row number lets Spark apply a per-task group limit
    before the shuffle, so a large district sends only `top` rows per task.
    """
    total = seconds_between("alarm_dttm", "close_dttm")
    rows = staging.select("supervisor_district", "id", "incident_number", total.alias("total_seconds")).where(
        F.col("supervisor_district").isNotNull() & F.col("total_seconds").isNotNull())
    w = Window.partitionBy("supervisor_district").orderBy(F.desc("total_seconds"), F.asc("id"))
    return (rows.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top)
            .select("supervisor_district", "rank", "id", "incident_number", "total_seconds"))


def column_profile(raw: DataFrame) -> DataFrame:
    """Nulls, distinct values and min/max (as text) of every raw column.

    Every value is rendered as text and unpivoted to (column, value); one
    aggregation then removes repeats before the shuffle and a second one per
    column counts and bounds them. Timestamps render as
    'YYYY-MM-DD HH:MM:SS[.ffffff]' without trailing zeros, which sorts in
    time order, so the text minimum is the earliest time.
    """
    pairs = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in RAW_COLUMNS])).alias("p")).select("p.*")
    values = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    g = values.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("value").cast("bigint").alias("distinct_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))
    order = F.array_position(F.array(*[F.lit(c) for c in RAW_COLUMNS]), F.col("column_name"))
    return g.orderBy(order).select("column_name", "null_count", "distinct_count", "min_value", "max_value")


VARIANT_COLUMNS = ["city", "battalion", "station_area", "supervisor_district", "neighborhood_district"]


def text_variant_report(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Dimension values that differ only in case or surrounding spaces."""
    columns = columns or VARIANT_COLUMNS
    pairs = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("p")
    ).select("p.*").where(F.col("value").isNotNull())
    counted = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    g = counted.groupBy("column_name", normal_form("value").alias("normal_form")).agg(
        F.array_sort(F.collect_list("value")).alias("variants"),
        F.sum("n").alias("rows"))
    return g.where(F.size("variants") >= 2).select("column_name", "normal_form", "variants", "rows")


def daily_citywide_summary(staging: DataFrame) -> DataFrame:
    """One line per day for the whole city."""
    rows = staging.where(F.col("incident_date").isNotNull())
    g = rows.groupBy(F.col("incident_date").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("units"),
        F.count_distinct("incident_number").alias("incidents"),
        *_response_aggs())
    return g.select("day", "units", "incidents", _mean_seconds_2dp().alias("avg_response_seconds"),
                    _pct("_delayed", "units").alias("delayed_pct"))


def fact_date_coverage(staging: DataFrame, as_of=None) -> DataFrame:
    """Why fact rows find no calendar day: undated, before 2000 or after as-of."""
    fact = models.fact_rows(staging)
    d = F.col("incident_date_id")
    reason = (F.when(d.isNull(), "null_date")
              .when(d < date_literal(models.CALENDAR_START), "before_dimension")
              .when(d > date_literal(models.as_date(as_of)), "after_as_of")
              .otherwise("matched"))
    return fact.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("units"), F.min(d).alias("first_date"), F.max(d).alias("last_date"))


def point_parse(raw: DataFrame) -> DataFrame:
    """Stored point text read back into longitude and latitude."""
    kind, lon, lat = parse_stored_point(F.col("point"))
    return raw.select("id", kind.alias("kind"), lon.alias("lon"), lat.alias("lat"))


def peak_committed_units(staging: DataFrame) -> DataFrame:
    """The most units of each battalion committed at once, per day with an alarm, and when that was first.

    A unit is committed from its alarm up to, but not at, its close. Running
    sums stay within one battalion and day; what earlier days left open is
    added from the days' totals. So no task gets a whole battalion.
    """
    units = staging.where((F.col("close_dttm") > F.col("alarm_dttm")) & F.col("battalion").isNotNull())
    step = F.explode(F.array(F.struct(F.col("alarm_dttm").alias("at"), F.lit(1).alias("alarms"), F.lit(1).alias("net")),
                             F.struct(F.col("close_dttm").alias("at"), F.lit(0).alias("alarms"), F.lit(-1).alias("net"))))
    moments = units.select("battalion", step.alias("s")).groupBy("battalion", F.to_date("s.at").alias("day"), "s.at").agg(
        F.sum("s.alarms").alias("alarms"), F.sum("s.net").alias("net"))
    before = Window.partitionBy("battalion").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("battalion", "day").agg(F.sum("net").alias("net"), F.sum("alarms").alias("n")).where(
        "net <> 0 or n > 0").select("battalion", "day", F.coalesce(F.sum("net").over(before), F.lit(0)).alias("open"))
    within = Window.partitionBy("battalion", "day").orderBy("at")
    busy = moments.withColumn("sum", F.sum("net").over(within)).where("alarms > 0").join(days, ["battalion", "day"])
    # The greatest pair of units and time counted backwards is the earliest peak.
    units_then = F.col("sum") + F.col("open")
    return busy.groupBy("battalion", "day").agg(
        F.sum("alarms").alias("alarms"), F.max(units_then).alias("peak_units"),
        F.min_by("at", F.struct(-units_then, "at")).alias("peak_at"))
