"""Streaming ingest: landed pages upserted into raw as they arrive.

`readStream` over the landing folder feeds `foreachBatch`. Each batch:

1. joins the pages still waiting for their run to finish (a table) with the
   new pages;
2. finds runs that are now complete (their empty status-200 page seen) or
   failed (a non-200 page before it);
3. validates the complete runs' records, quarantines invalid ones, and
   upserts the valid ones into the months of raw that hold their ids, with a
   stamp for this batch. Runs may end
   in another order than they began, so the first and last arrival of each id
   are kept beside raw, and a late run changes only what it would have
   changed in its own turn;
4. brings the daily rollup in line where months changed, if asked to;
5. writes back the pages of runs still open. Pages that come after their run
   has ended are merged at once, or dropped with a failed run.

Every table version a batch writes is tagged with the batch id, and a batch
reads the versions from before its id. A batch replayed after a crash thus
starts from the same state and ends with the same payload; only `_loaded_at`
may differ. The stream's own checkpoint records which files each batch took,
so a restart resumes where the last committed batch stopped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.functions import month_start
from sirenflow.operators.validation import validate
from sirenflow.plans import monthly
from sirenflow.plans.ingest import REJECTED_TABLE, arrival_order, merge_records, rejected_records
from sirenflow.schema import RAW_COLUMNS, RAW_SCHEMA, RAW_TABLE
from sirenflow.sources.pages import PAGE_FILES, decode_bodies, is_empty_array
from sirenflow.streaming.landing import PAGE_SCHEMA, page_stream
from sirenflow.warehouse import Warehouse

PENDING_TABLE = ("raw", "pending_pages")
STREAM_RUNS_TABLE = ("raw", "stream_run_status")
ARRIVALS_TABLE = ("raw", "stream_arrivals")
_ORDER = "struct<started_at:timestamp_ntz,extract_id:bigint,page_no:int,pos:int>"
ARRIVALS = f"id string, first {_ORDER}, last {_ORDER}"


class IngestInterrupted(RuntimeError):
    """Raised by a rehearsal stop after a batch was written but not committed."""


def run_states(pages: DataFrame) -> DataFrame:
    """Per run: 'complete', 'failed' or 'open', and the empty page's number."""
    empty = (F.col("status") == 200) & is_empty_array(F.col("body"))
    g = pages.groupBy("extract_id").agg(
        F.min(F.when(empty, F.col("page_no"))).alias("end_page_no"),
        F.min(F.when(F.col("status") != 200, F.col("page_no"))).alias("error_page_no"))
    failed = F.col("error_page_no").isNotNull() & (
        F.col("end_page_no").isNull() | (F.col("error_page_no") < F.col("end_page_no")))
    complete = ~failed & F.col("end_page_no").isNotNull()
    return g.select("extract_id", "end_page_no",
                    F.when(failed, "failed").when(complete, "complete").otherwise("open").alias("state"))


def taken_now(pages: DataFrame, ends: DataFrame) -> DataFrame:
    """Pages of complete runs that precede the empty page that ended their run."""
    return pages.join(F.broadcast(ends), "extract_id").where(F.col("page_no") < F.col("end_page_no")).drop("end_page_no")


def arrivals(raw: DataFrame, valid: DataFrame, merged: DataFrame) -> DataFrame:
    """First and last arrival of each id in a batch; `first` is NULL for ids that raw had before any batch."""
    inserted = merged.where("first is not null").select("id")
    older = raw.select("id").join(inserted, "id", "left_anti").withColumn("older", F.lit(True))
    now = valid.select("id", arrival_order().alias("o")).groupBy("id").agg(F.min("o").alias("a"), F.max("o").alias("b"))
    return now.join(older, "id", "left").select("id", F.when(F.col("older").isNull(), F.col("a")).cast(_ORDER).alias("first"),
                                                F.col("b").cast(_ORDER).alias("last"))


RUN_STATES = "extract_id bigint, state string, end_page_no int, batch_id bigint"


class StreamIngest:
    """The per-batch work of the streaming ingest, bound to one warehouse.

    `runs` may be a function that returns the run table, so that runs entered
    while the stream is up are found. With `rollup`, the daily rollup of the
    raw table is kept in that table after every batch.
    """

    def __init__(self, warehouse: Warehouse, runs: DataFrame | Callable[[], DataFrame],
                 interrupt_after_batches: int | None = None, rollup: tuple[str, str] | None = None):
        self.wh = warehouse
        self.runs = runs if callable(runs) else lambda: runs
        self.interrupt_after = interrupt_after_batches
        self.rollup = rollup
        self.batches_done = 0
        self.last_stamp: dt.datetime | None = None

    def process(self, batch: DataFrame, batch_id: int) -> None:
        wh, spark = self.wh, batch.sparkSession
        pending = wh.read_or_none(*PENDING_TABLE, schema=PAGE_SCHEMA, before_tag=batch_id)
        pages = batch.select(*[F.col(f.name) for f in PAGE_SCHEMA.fields])
        if pending is not None:
            pages = pending.unionByName(pages)
        pages = pages.dropDuplicates(["extract_id", "page_no"]).persist()
        try:
            # One row per run with pages in flight: a handful, not data-sized.
            states = {r["extract_id"]: r.asDict() for r in run_states(pages).collect()}
            # A run that ended in an earlier batch keeps its outcome; pages of it may still come late.
            ended = wh.read_or_none(*STREAM_RUNS_TABLE, schema=RUN_STATES, before_tag=batch_id)
            if ended is not None and states:
                for r in ended.where(F.col("extract_id").isin(list(states))).collect():
                    states[r["extract_id"]] = {**r.asDict(), "ended": True}
            done = [(k, r["end_page_no"]) for k, r in states.items() if r["state"] == "complete"]
            closed = [(k, r["state"], r["end_page_no"], batch_id) for k, r in states.items()
                      if r["state"] != "open" and "ended" not in r]
            open_runs = [k for k, r in states.items() if r["state"] == "open"]
            if done:
                self._merge(taken_now(pages, spark.createDataFrame(done, "extract_id bigint, end_page_no int")), batch_id)
            elif self.rollup and wh.current(*self.rollup, before_tag=batch_id) is None:
                monthly.rollup_months(wh, self.rollup, tag=batch_id)
            wh.write(*PENDING_TABLE, pages.where(F.col("extract_id").isin(open_runs)), tag=batch_id, options=PAGE_FILES)
            if closed:
                wh.write(*STREAM_RUNS_TABLE, spark.createDataFrame(closed, RUN_STATES), tag=batch_id, append_to=batch_id)
        finally:
            pages.unpersist()
        self.batches_done += 1
        if self.interrupt_after is not None and self.batches_done >= self.interrupt_after:
            raise IngestInterrupted(f"stopped after batch {batch_id} was written")

    def _merge(self, taken: DataFrame, batch_id: int) -> None:
        wh = self.wh
        runs = self.runs().select("extract_id", "started_at")
        recs = decode_bodies(taken).join(runs, "extract_id", "left")
        checked = validate(recs, "load", keep=["extract_id", "page_no", "pos", "started_at", "fetched_at"])
        checked = checked.persist()
        try:
            base = wh.read(*RAW_TABLE, schema=RAW_SCHEMA, before_tag=batch_id)
            stamp = self._stamp(base, taken)
            wh.write(*REJECTED_TABLE, rejected_records(checked), tag=batch_id, append_to=batch_id)
            valid = checked.where("valid")
            merged = wh.read_or_none(*ARRIVALS_TABLE, schema=ARRIVALS, before_tag=batch_id)
            if merged is None:
                merged = base.sparkSession.createDataFrame([], ARRIVALS)
            merged = merged.groupBy("id").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            wh.write(*ARRIVALS_TABLE, arrivals(base, valid, merged), tag=batch_id, append_to=batch_id)
            whole = wh.current(*RAW_TABLE, before_tag=batch_id)["partition_column"] != monthly.MONTH
            months = merge_records(wh, valid, stamp, merged, batch_id).changed
            if self.rollup:
                # A late run may move a response to the month of its own first record.
                moved = valid.select(month_start("incident_date").alias("m")).distinct().collect()
                changed = None if whole else list({*months, *(r["m"] for r in moved)})
                monthly.rollup_months(wh, self.rollup, changed, tag=batch_id)
            self.last_stamp = stamp
        finally:
            checked.unpersist()

    def _stamp(self, base: DataFrame, pages: DataFrame) -> dt.datetime:
        """This batch's load stamp: the newest fetch time, later than every earlier stamp."""
        prev = self.last_stamp
        if prev is None:
            prev = base.agg(F.max("_loaded_at")).collect()[0][0]
        fetched = pages.agg(F.max("fetched_at")).collect()[0][0]
        stamp = fetched or dt.datetime(1970, 1, 1)
        if prev is not None and stamp <= prev:
            stamp = prev + dt.timedelta(microseconds=1)
        return stamp


def start_ingest_stream(spark: SparkSession, warehouse: Warehouse, landing: str, runs: DataFrame,
                        checkpoint: str, files_per_trigger: int | None = None, catch_up: bool = True,
                        interrupt_after_batches: int | None = None, rollup: tuple[str, str] | None = None):
    """Start the streaming ingest; returns the running query.

    With `catch_up`, all available files are processed and the query stops
    (an `availableNow` trigger), which is how a scheduled run uses it.
    """
    warehouse.create_namespaces()
    warehouse.create_if_absent(*RAW_TABLE, RAW_SCHEMA)
    job = StreamIngest(warehouse, runs, interrupt_after_batches, rollup)
    writer = page_stream(spark, landing, files_per_trigger).writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if catch_up else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_ingest_stream(spark: SparkSession, warehouse: Warehouse, landing: str, runs: DataFrame,
                      checkpoint: str, **kw) -> DataFrame:
    """Catch up on all landed pages and return the raw table."""
    query = start_ingest_stream(spark, warehouse, landing, runs, checkpoint, **kw)
    query.awaitTermination()
    return warehouse.read(*RAW_TABLE, schema=RAW_SCHEMA).select(*RAW_COLUMNS)
