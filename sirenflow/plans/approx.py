"""Approximate and sampled views for dashboards over very long history.

The sketches are mergeable partial aggregates, so a hot group costs nothing
extra and per-day sketches could be stored and combined later.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.functions import micros_between, month_start
from sirenflow.functions.text import address_key
from sirenflow.schema import STAGING_COLUMNS

# HLL sketch size (log2 of registers): about 0.8% standard error, and exact
# counting (list and set modes) for small groups.
HLL_LG_K = 14
# Rank accuracy of the quantile summaries: error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_incidents(staging: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct incident numbers per district and month."""
    rows = staging.where(F.col("incident_date").isNotNull() & F.col("supervisor_district").isNotNull())
    g = rows.groupBy("supervisor_district", month_start("incident_date").alias("month")).agg(
        F.hll_sketch_agg("incident_number", lg_k).alias("sketch"))
    return g.select("supervisor_district", "month",
                    F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_incidents"))


def approx_response_quantiles(staging: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile response per battalion."""
    sec = micros_between("alarm_dttm", "arrival_dttm").cast("double") / 1e6
    rows = staging.select("battalion", sec.alias("s")).where(
        F.col("battalion").isNotNull() & F.col("s").isNotNull())
    g = rows.groupBy("battalion").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("s", [0.5, 0.9, 0.99], accuracy).alias("p"))
    return g.select("battalion", "n", F.col("p")[0].alias("p50_seconds"),
                    F.col("p")[1].alias("p90_seconds"), F.col("p")[2].alias("p99_seconds"))


def heavy_hitter_addresses(staging: DataFrame, share: float = 0.01) -> DataFrame:
    """Addresses holding at least `share` of all unit responses.

    Counts are exact, which meets every approximation bound: the per-task
    partial aggregate shrinks the hot address to one row per task before the
    shuffle, and only the per-address totals are compared with the threshold.
    """
    keyed = staging.where(F.col("address").isNotNull()).select(address_key("address").alias("address_key"))
    keyed = keyed.where(F.col("address_key") != "")
    counts = keyed.groupBy("address_key").agg(F.count(F.lit(1)).alias("approx_units")).persist()
    # The total is one number; it comes back as a literal so the per-address
    # table is filtered where it lies instead of gathered into one window.
    total = counts.agg(F.sum("approx_units")).collect()[0][0] or 0
    least = Fraction(str(share)) * total
    return counts.where(F.col("approx_units") >= math.ceil(least)).select(
        "address_key", "approx_units")


def stratified_sample(staging: DataFrame, fraction: float = 0.01, seed: int = 42,
                      stratum: str = "supervisor_district") -> DataFrame:
    """Keep each row independently with probability `fraction`, per stratum.

    The draw is a hash of (seed, stratum, id), so the same seed and input
    return the same rows whatever the partitioning, and strata are drawn
    independently of each other.
    """
    u = (F.xxhash64(F.lit(seed), F.coalesce(F.col(stratum), F.lit("\u0000null")), F.col("id"))
         .bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53))
    return staging.where(u < fraction).select(*STAGING_COLUMNS)
