"""Exact nearest-rank quantiles per group without sorting a whole group in one task.

A battalion may hold a third of all rows, so a window partitioned by group
would put it in one task. Instead two aggregations narrow the search:

1. Count values per (group, coarse bucket). The bucket count per group is
   bounded by the value range, not by the row count; a cumulative sum over
   these counts finds the bucket holding rank k and the rank left inside it.
2. Count distinct values per (group, quantile) inside only that bucket and
   take the value where the cumulative count reaches the remaining rank.

Both steps are partial aggregations, so a hot group is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, group: str, value: str, qs: list[float],
                    bucket_width: int = 1_000_000) -> DataFrame:
    """Nearest-rank quantiles: the k-th smallest value with k = ceil(q * n).

    `value` must be an integer column (e.g. microseconds). Returns columns
    (group, q, n, value).
    """
    vals = df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(
        F.col(group).alias("g"), F.col(value).cast("long").alias("v"))
    hist = (vals.groupBy("g", F.floor(F.col("v") / bucket_width).alias("b"))
            .agg(F.count(F.lit(1)).alias("c")))
    w = Window.partitionBy("g").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    wn = Window.partitionBy("g")
    hist = hist.withColumn("cum", F.sum("c").over(w)).withColumn("n", F.sum("c").over(wn))
    ranks = (hist.withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in qs])))
             .withColumn("k", F.ceil(F.col("q") * F.col("n")).cast("long"))
             .withColumn("k", F.greatest(F.col("k"), F.lit(1)))
             .where((F.col("cum") >= F.col("k")) & (F.col("cum") - F.col("c") < F.col("k")))
             .select("g", "q", "n", "b", (F.col("k") - (F.col("cum") - F.col("c"))).alias("r")))
    inside = (vals.withColumn("b", F.floor(F.col("v") / bucket_width))
              .join(ranks.select("g", "b").distinct(), ["g", "b"], "left_semi")
              .groupBy("g", "b", "v").agg(F.count(F.lit(1)).alias("c")))
    wv = Window.partitionBy("g", "b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("cum", F.sum("c").over(wv))
    picked = (inside.join(ranks, ["g", "b"])
              .where((F.col("cum") >= F.col("r")) & (F.col("cum") - F.col("c") < F.col("r")))
              .select(F.col("g").alias(group), "q", "n", F.col("v").alias(value)))
    return picked
