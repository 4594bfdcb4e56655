"""Gap-based chains of events per key, safe for a key holding a tenth of all rows.

Events of one key form a chain while each follows the previous within a
gap. A window over the whole key would put a hot key in one task, so events
are split into (key, time bucket) slices. Chain breaks inside a slice come
from a window over the slice; the break at a slice's first event compares
with the previous non-empty slice's last event, found from a small per-slice
summary. A running count of breaks then numbers the chains across slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_chains(events: DataFrame, key: str, ts: str, max_gap_seconds: int,
               bucket_seconds: int = 7 * 86400) -> DataFrame:
    """Number each event's chain within its key.

    A new chain starts when the time since the previous event of the key is
    more than `max_gap_seconds` (a gap exactly equal continues the chain).
    Adds `chain_no` (0-based within the key). `ts` must be a timestamp.
    """
    us = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))
    gap_us = max_gap_seconds * 1_000_000
    e = events.withColumn("_t", us).withColumn(
        "_bucket", F.floor(F.col("_t") / (bucket_seconds * 1_000_000)))
    in_slice = Window.partitionBy(key, "_bucket").orderBy("_t")
    e = e.withColumn("_prev", F.lag("_t").over(in_slice)).withColumn(
        "_first", F.row_number().over(in_slice) == 1)
    slices = e.groupBy(key, "_bucket").agg(
        F.max("_t").alias("_last_t"),
        F.sum(F.when(~F.col("_first") & (F.col("_t") - F.col("_prev") > gap_us), 1).otherwise(0))
        .alias("_inner_breaks"))
    by_key = Window.partitionBy(key).orderBy("_bucket")
    slices = slices.withColumn("_prev_last", F.lag("_last_t").over(by_key))
    first_rows = e.where("_first").select(key, "_bucket", F.col("_t").alias("_first_t"))
    slices = slices.join(first_rows, [key, "_bucket"]).withColumn(
        "_head_break",
        F.when(F.col("_prev_last").isNotNull() & (F.col("_first_t") - F.col("_prev_last") > gap_us), 1)
        .otherwise(0))
    slices = slices.withColumn(
        "_offset",
        F.coalesce(F.sum(F.col("_head_break") + F.col("_inner_breaks")).over(
            by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.col("_head_break"))
    brk = F.when(~F.col("_first") & (F.col("_t") - F.col("_prev") > gap_us), 1).otherwise(0)
    e = e.withColumn("_cum", F.sum(brk).over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
    out = e.join(slices.select(key, "_bucket", "_offset"), [key, "_bucket"])
    return (out.withColumn("chain_no", (F.col("_offset") + F.col("_cum")).cast("long"))
            .drop("_t", "_bucket", "_prev", "_first", "_cum", "_offset"))
