"""Live counts from the landed page stream.

* First-seen ids: a streaming aggregation keyed by id (Spark's state store,
  kept in the query checkpoint) emits changed ids each trigger; the sink
  replaces those rows in a table.
* District-hour volume and delay alerts: each trigger takes the first
  arrival of every valid id in the batch, drops ids already counted (a
  semi join against the counted-id table with the batch's ids as the small
  side), and adds the new ids to cumulative per-(district, hour) counts.
  Nothing is dropped for lateness, so no watermark is used.

Table versions written by a trigger are tagged with its batch id and each
trigger reads the versions from before its id, so a replay is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sirenflow.functions import micros_between, round_ratio
from sirenflow.functions.timecalc import hour_start
from sirenflow.functions.jsonvalues import is_string
from sirenflow.operators.merge import keyed_replace
from sirenflow.operators.validation import parse_fields, validate
from sirenflow.schema import DELAY_THRESHOLD_SECONDS
from sirenflow.sources.pages import decode_bodies
from sirenflow.streaming.landing import page_stream
from sirenflow.warehouse import Warehouse

FIRST_SEEN_TABLE = ("mart", "stream_first_seen_ids")
COUNTED_IDS_TABLE = ("mart", "stream_counted_ids")
DISTRICT_HOURS_TABLE = ("mart", "stream_district_hours")

FIRST_SEEN_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("first_extract_id", T.LongType()),
    T.StructField("first_fetched_at", T.TimestampNTZType()), T.StructField("times_seen", T.LongType()),
    T.StructField("runs_seen", T.LongType())])
COUNTED_SCHEMA = T.StructType([T.StructField("id", T.StringType())])
HOURS_SCHEMA = T.StructType([
    T.StructField("supervisor_district", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("units", T.LongType()), T.StructField("delayed", T.LongType())])


def _finish(query, catch_up: bool):
    if catch_up:
        query.awaitTermination()
    return query


# -- first-seen ids -------------------------------------------------------------
def first_seen_updates(pages: DataFrame) -> DataFrame:
    """Streaming aggregate per id of records whose id is a JSON string."""
    recs = parse_fields(decode_bodies(pages)).where(is_string(F.col("_f.id")))
    recs = recs.select(F.variant_get(F.col("_f.id"), "$", "string").alias("id"),
                       "extract_id", "page_no", "pos", "fetched_at")
    return recs.groupBy("id").agg(
        F.min(F.struct("fetched_at", "page_no", "pos", "extract_id")).alias("first"),
        F.count(F.lit(1)).alias("times_seen"),
        F.collect_set("extract_id").alias("runs"))


def start_first_seen(spark: SparkSession, wh: Warehouse, landing: str, checkpoint: str,
                     files_per_trigger: int | None = None, catch_up: bool = True):
    wh.create_namespaces()

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The merge reads the rows twice; each time would restore and save the whole state.
        rows = batch.select("id", F.col("first.extract_id").alias("first_extract_id"),
                            F.col("first.fetched_at").alias("first_fetched_at"), "times_seen",
                            F.size("runs").cast("bigint").alias("runs_seen")).persist()
        try:
            old = wh.read_or_none(*FIRST_SEEN_TABLE, schema=FIRST_SEEN_SCHEMA, before_tag=batch_id)
            new = rows if old is None else keyed_replace(old, rows, "id")
            wh.write(*FIRST_SEEN_TABLE, new, tag=batch_id)
        finally:
            rows.unpersist()

    q = (first_seen_updates(page_stream(spark, landing, files_per_trigger))
         .writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", checkpoint))
    q = q.trigger(availableNow=True) if catch_up else q.trigger(processingTime="1 minute")
    return _finish(q.start(), catch_up)


# -- district-hour counts ---------------------------------------------------------
def first_arrivals(batch: DataFrame) -> DataFrame:
    """The batch's first arrival of each valid id with its district-hour and delay."""
    checked = validate(decode_bodies(batch), "load", keep=["page_no", "pos", "fetched_at"], output=[
        "page_no", "pos", "fetched_at", "id", "supervisor_district", "alarm_dttm", "arrival_dttm", "valid"])
    valid = checked.where("valid")
    order = F.struct("fetched_at", "page_no", "pos")
    firsts = valid.groupBy("id").agg(F.min_by(F.struct(
        "supervisor_district", "alarm_dttm",
        (micros_between("alarm_dttm", "arrival_dttm") > DELAY_THRESHOLD_SECONDS * 1_000_000).alias("late")),
        order).alias("f"))
    return firsts.select("id", "f.*")


def start_district_hours(spark: SparkSession, wh: Warehouse, landing: str, checkpoint: str,
                         files_per_trigger: int | None = None, catch_up: bool = True):
    wh.create_namespaces()

    def sink(batch: DataFrame, batch_id: int) -> None:
        firsts = first_arrivals(batch).persist()
        try:
            counted = wh.read_or_none(*COUNTED_IDS_TABLE, schema=COUNTED_SCHEMA, before_tag=batch_id)
            fresh = firsts
            if counted is not None:
                # Spark broadcasts the batch's ids if they measure small; the counted-id table is then only scanned.
                already = counted.join(firsts.select("id"), "id", "left_semi")
                fresh = firsts.join(already, "id", "left_anti")
            fresh = fresh.persist()
            wh.write(*COUNTED_IDS_TABLE, fresh.select("id"), tag=batch_id, append_to=batch_id)
            add = (fresh.where(F.col("alarm_dttm").isNotNull() & F.col("supervisor_district").isNotNull())
                   .groupBy("supervisor_district", hour_start("alarm_dttm").alias("window_start"))
                   .agg(F.count(F.lit(1)).alias("units"), F.count_if("late").alias("delayed")))
            old = wh.read_or_none(*DISTRICT_HOURS_TABLE, schema=HOURS_SCHEMA, before_tag=batch_id)
            if old is not None:
                add = (old.unionByName(add).groupBy("supervisor_district", "window_start")
                       .agg(F.sum("units").alias("units"), F.sum("delayed").alias("delayed")))
            wh.write(*DISTRICT_HOURS_TABLE, add.select(
                "supervisor_district", "window_start", F.col("units").cast("bigint"),
                F.col("delayed").cast("bigint")), tag=batch_id)
            fresh.unpersist()
        finally:
            firsts.unpersist()

    q = (page_stream(spark, landing, files_per_trigger).writeStream.foreachBatch(sink)
         .option("checkpointLocation", checkpoint))
    q = q.trigger(availableNow=True) if catch_up else q.trigger(processingTime="1 minute")
    return _finish(q.start(), catch_up)


def hourly_volume(hours: DataFrame) -> DataFrame:
    return hours.select("supervisor_district", "window_start",
                        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "units")


def delay_alerts(hours: DataFrame, min_units: int = 5) -> DataFrame:
    """District-hours with at least `min_units` responses, most of them delayed."""
    return hours.where((F.col("units") >= min_units) & (F.col("delayed") * 2 > F.col("units"))).select(
        "supervisor_district", "window_start", "units", "delayed",
        round_ratio(F.col("delayed") * 100, F.col("units"), 2).alias("delayed_pct"))
