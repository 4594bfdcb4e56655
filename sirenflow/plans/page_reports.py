"""Jobs over the landed pages: lookback, freshness, schema drift, points, overlaps,
and corrections the first-payload upsert would drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.functions.jsonvalues import json_type, timestamp_value
from sirenflow.functions.points import point_part_columns, repr_from_parts, wkt_from_parts
from sirenflow.functions.timecalc import timestamp_text
from sirenflow.operators.validation import parse_fields
from sirenflow.plans.ingest import arrival_order, validated_records
from sirenflow.schema import RECORD_FIELDS
from sirenflow.sources.pages import decode_bodies, distinct_pages, is_empty_array, landed_records


def lookback_filter(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Records dated on or after their run's lookback bound (date-only is midnight)."""
    recs = landed_records(pages).join(runs.select("extract_id", "since_ts"), "extract_id")
    d = timestamp_value(F.variant_get(F.try_parse_json("record"), "$.incident_date", "variant"))
    return recs.select("extract_id", "page_no", "pos", d.alias("incident_date"), "record", "since_ts").where(
        F.col("incident_date") >= F.col("since_ts")).drop("since_ts")


def extract_freshness(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run with pages: newest times, lag behind the run, out-of-lookback and undated records."""
    good = distinct_pages(pages).where("status = 200")
    ends = good.where(is_empty_array(F.col("body"))).groupBy("extract_id").agg(F.min("page_no").alias("end_page_no"))
    before_end = good.join(ends, "extract_id", "left").where("end_page_no is null or page_no < end_page_no")
    recs = parse_fields(decode_bodies(before_end.drop("end_page_no")))
    recs = recs.select("extract_id",
                       timestamp_value(F.col("_f.alarm_dttm")).alias("alarm"),
                       timestamp_value(F.col("_f.data_loaded_at")).alias("dla"),
                       timestamp_value(F.col("_f.incident_date")).alias("inc"))
    per_run = recs.join(runs.select("extract_id", "since_ts"), "extract_id").groupBy("extract_id").agg(
        F.max("alarm").alias("newest_alarm"), F.max("dla").alias("newest_data_loaded_at"),
        F.count_if(F.col("inc") < F.col("since_ts")).alias("before_since"),
        F.count_if(F.col("inc").isNull()).alias("undated"))
    with_pages = distinct_pages(pages).select("extract_id").distinct().join(
        runs.select("extract_id", "started_at"), "extract_id")
    j = with_pages.join(per_run, "extract_id", "left")
    lag = F.floor(F.timestamp_diff("MICROSECOND", F.col("newest_alarm"), F.col("started_at")) / 1_000_000)
    return j.select("extract_id", "newest_alarm", "newest_data_loaded_at",
                    lag.cast("bigint").alias("lag_seconds"),
                    F.coalesce("before_since", F.lit(0)).cast("bigint").alias("before_since"),
                    F.coalesce("undated", F.lit(0)).cast("bigint").alias("undated"))


def point_repr_text(pages: DataFrame) -> DataFrame:
    """Stored rendering of each present point; non-objects give NULL."""
    recs = parse_fields(landed_records(pages)).where(F.col("_f.point").isNotNull())
    p = F.col("_f.point")
    staged = recs.select("extract_id", "page_no", "pos", "record", "_f", *point_part_columns(p))
    is_obj = F.coalesce(F.col("_pk").startswith("OBJECT"), F.lit(False))
    return staged.select("extract_id", "page_no", "pos", is_obj.alias("is_object"),
                         repr_from_parts(p, F.get_json_object("record", "$.point")).alias("point"))


def point_wkt(pages: DataFrame) -> DataFrame:
    """WKT of each object-valued point from its first two coordinates."""
    recs = parse_fields(landed_records(pages))
    p = F.col("_f.point")
    staged = recs.select("extract_id", "page_no", "pos", "_f", *point_part_columns(p)).where(
        F.coalesce(F.col("_pk").startswith("OBJECT"), F.lit(False)))
    x, y, wkt = wkt_from_parts(p)
    return staged.select("extract_id", "page_no", "pos", x.alias("x"), y.alias("y"), wkt.alias("wkt"))


def unknown_fields_report(pages: DataFrame) -> DataFrame:
    """Top-level fields outside the incident schema, by JSON kind."""
    recs = landed_records(pages)
    fields = F.try_variant_get(F.try_parse_json("record"), "$", "map<string,variant>")
    kv = recs.select("extract_id", F.explode(fields).alias("field", "value"))
    kv = kv.where(~F.col("field").isin(*RECORD_FIELDS))
    return kv.groupBy("field", json_type(F.col("value")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("extract_id").alias("runs"))


def page_overlap_duplicates(pages: DataFrame) -> DataFrame:
    """Ids delivered more than once within one run."""
    recs = parse_fields(landed_records(pages))
    idv = F.col("_f.id")
    recs = recs.where(F.schema_of_variant(idv) == "STRING").select(
        "extract_id", "page_no", F.variant_get(idv, "$", "string").alias("id"),
        F.to_json(F.try_parse_json("record")).alias("canon"))
    g = recs.groupBy("extract_id", "id").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("page_no").alias("pages"),
        F.count_distinct("canon").alias("_forms"))
    return g.where(F.col("copies") > 1).select("extract_id", "id", "copies", "pages",
                                               (F.col("_forms") == 1).alias("identical"))


PAYLOAD_FIELDS = [f for f in RECORD_FIELDS if f not in ("id", "data_loaded_at")]


def lost_corrections(pages: DataFrame, runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Re-sent values that differ from the stored raw row and would be discarded."""
    valid = validated_records(pages, runs).where("valid").select(
        *RECORD_FIELDS, arrival_order().alias("_order"))
    stored = raw.select("id", *[F.col(f).alias(f"raw_{f}") for f in PAYLOAD_FIELDS]).dropDuplicates(["id"])
    j = valid.join(stored, "id")

    def text(c: str):
        if dict(j.dtypes)[c] == "timestamp_ntz":
            return timestamp_text(c)
        return F.col(c).cast("string")

    pairs = j.select("id", "_order", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), text(f).alias("new"), text(f"raw_{f}").alias("old"),
                 (~F.col(f).eqNullSafe(F.col(f"raw_{f}"))).alias("diff"))
        for f in PAYLOAD_FIELDS])).alias("p")).select("id", "_order", "p.*").where("diff")
    return pairs.groupBy("id", "field").agg(
        F.first("old").alias("stored_value"),
        F.max_by("new", "_order").alias("latest_value"),
        F.count(F.lit(1)).alias("times_sent"))

