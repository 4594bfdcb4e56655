"""Land fetched API pages as files, oldest first, for the streaming jobs.

A stream takes the files that have landed since it last ran. Each delivery
holds the pages of some minutes of fetching, and all pages of earlier
deliveries were fetched before them, so a stream sees pages in fetch order.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sirenflow.session import Scratch
from sirenflow.sources.pages import PAGE_FILES

PAGE_SCHEMA = T.StructType([
    T.StructField("extract_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

#: Deliveries that a backlog is landed in at most. Every batch of a stream also reads what earlier
#: ones stored, so batches of a fixed size would cost the square of a backlog.
MOST_DELIVERIES = 4


def deliver_pages(pages: DataFrame, folder: str, least_minutes: int = 1) -> Iterator[tuple[int, int]]:
    """Land pages in fetch order; yields (number, total) after each delivery, for a stream to take it.

    A delivery spans at least `least_minutes` minutes in which pages were
    fetched. Only the list of these minutes reaches the driver.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    minute = F.floor(F.timestamp_diff("SECOND", epoch, F.col("fetched_at")) / 60)
    kept = Scratch(pages.sparkSession).save(
        pages.dropDuplicates(["extract_id", "page_no"]).where(F.col("fetched_at").isNotNull())
        .select(minute.alias("_minute"), *[F.col(f.name).cast(f.dataType) for f in PAGE_SCHEMA.fields]), **PAGE_FILES)
    minutes = [r["_minute"] for r in kept.select("_minute").distinct().orderBy("_minute").collect()]
    starts = minutes[::max(least_minutes, -(-len(minutes) // MOST_DELIVERIES))]
    for number, start in enumerate(starts, 1):
        due = F.col("_minute") >= start
        if number < len(starts):
            due &= F.col("_minute") < starts[number]
        kept.where(due).drop("_minute").write.mode("append").options(**PAGE_FILES).parquet(folder)
        yield number, len(starts)


def page_stream(spark: SparkSession, folder: str, files_per_trigger: int | None) -> DataFrame:
    """Landed pages as a stream; a batch takes all waiting files unless `files_per_trigger` bounds it."""
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)
