"""One call from the paged API to the raw table.

Each run fetches its pages until an empty one, lands them, and is entered in
the run ledger whether it succeeds or not. Only complete runs reach the raw
table; their invalid records go to the quarantine with the reasons.

The runs of one call are merged together. Records keep the order of their
runs and each run its own load stamp, so the table and the ledger are those of
loading one run after another, but the stored table is read and written once.
"""

from __future__ import annotations

import datetime as dt
from typing import Protocol

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sirenflow.operators.merge import high_water_mark
from sirenflow.plans.ingest import REJECTED_TABLE, merge_records, rejected_records, validated_records
from sirenflow.schema import RAW_SCHEMA, RAW_TABLE
from sirenflow.sources import paged_api
from sirenflow.sources.pages import PAGE_FILES, distinct_pages, scan_summary, taken_pages
from sirenflow.sources.tables import PAGE_COLUMNS
from sirenflow.warehouse import NEWEST, Warehouse

PAGES_TABLE = ("raw", "api_pages")
LEDGER_TABLE = ("raw", "extract_ledger")
LEDGER = ("extract_id bigint, started_at timestamp_ntz, since_ts timestamp_ntz, status string, pages bigint, "
          "records bigint, rejected bigint, inserted bigint, refreshed bigint, raw_rows bigint")


class PageSource(Protocol):
    """Where pages come from. A source that can answer many runs at once also has `pages_of_all(runs)`."""

    def pages(self, run: Row, since: dt.datetime) -> DataFrame:
        """The responses to one run's requests, up to the page that ends it."""


class Api:
    """Pages fetched over HTTP by executors, `tasks` at a time, from the endpoint that a run names."""

    def __init__(self, spark: SparkSession, tasks: int = 4):
        self.spark, self.tasks = spark, tasks
        paged_api.register(spark)

    def pages(self, run: Row, since: dt.datetime) -> DataFrame:
        return (self.spark.read.format("paged_json").option("url", run["endpoint"])
                .option("page_size", run["page_limit"]).option("extract_id", run["extract_id"])
                .option("since", since.isoformat(timespec="seconds")).option("partitions", self.tasks).load())


class Landed:
    """Pages that were fetched before, given out again as their run got them."""

    def __init__(self, pages: DataFrame):
        self.landed = pages

    def pages(self, run: Row, since: dt.datetime) -> DataFrame:
        return self._taken(self.landed.where(F.col("extract_id") == run["extract_id"]))

    def pages_of_all(self, runs: list[Row]) -> DataFrame:
        runs = self.landed.sparkSession.createDataFrame([(r["extract_id"],) for r in runs], "extract_id bigint")
        return self._taken(self.landed.join(F.broadcast(runs), "extract_id", "left_semi"))

    @staticmethod
    def _taken(pages: DataFrame) -> DataFrame:
        return taken_pages(distinct_pages(pages)).select(*PAGE_COLUMNS)


def new_run(spark: SparkSession, endpoint: str, extract_id: int, page_limit: int = 50_000,
            started_at: dt.datetime | None = None) -> DataFrame:
    """The one-row run table of an extraction that begins now."""
    return spark.createDataFrame([(extract_id, started_at or dt.datetime.now(), page_limit, endpoint)],
                                 "extract_id bigint, started_at timestamp_ntz, page_limit int, endpoint string")


def extract_and_load(wh: Warehouse, source: PageSource, runs: DataFrame) -> DataFrame:
    """Fetch, record, validate and load runs in the order they started; returns their ledger entries.

    A run that ends in an error page, or never ends, is recorded and leaves
    the raw table as it was. If fetching or decoding a run breaks down, the
    runs before it are loaded, it is recorded as failed, and the error is
    raised. `raw.fire_incidents` then reads the loaded table in this session's
    SQL.
    """
    wh.create_if_absent(*RAW_TABLE, RAW_SCHEMA)
    raw_rows = wh.read(*RAW_TABLE, schema=RAW_SCHEMA).count()
    # One small row for each run of this call; a daily load has one.
    todo = runs.orderBy("started_at", "extract_id").collect()
    together = [todo] if todo and hasattr(source, "pages_of_all") else [[run] for run in todo]
    entries: list[dict] = []
    try:
        for group in together:
            try:
                asked = source.pages_of_all(group) if hasattr(source, "pages_of_all") else source.pages(group[0], _since(group[0]))
                pages = wh.land(*PAGES_TABLE, asked, PAGE_FILES)
            except Exception:
                entries += map(_entry, group)
                raise
            _load(wh, pages, group, entries)
    finally:
        for entry in entries:
            raw_rows += entry["inserted"]
            entry["raw_rows"] = raw_rows
        ledger = wh.spark.createDataFrame([tuple(e.values()) for e in entries], LEDGER)
        wh.write(*LEDGER_TABLE, ledger, append_to=NEWEST)
    wh.name_current(*RAW_TABLE)
    return ledger


def _since(run: Row) -> dt.datetime:
    return (run["started_at"] - dt.timedelta(days=paged_api.LOOKBACK_DAYS)).replace(microsecond=0)


def _entry(run: Row) -> dict:
    return dict(extract_id=run["extract_id"], started_at=run["started_at"], since_ts=_since(run), status="failed",
                pages=0, records=0, rejected=0, inserted=0, refreshed=0, raw_rows=0)


def _load(wh: Warehouse, pages: DataFrame, runs: list[Row], entries: list[dict]) -> None:
    """Load the complete ones among some runs from their landed pages; adds a ledger entry for each run.

    If a page can't be decoded, the runs are loaded in halves, down to the run
    that has it.
    """
    of_runs = wh.spark.createDataFrame([(r["extract_id"], r["started_at"], _since(r)) for r in runs],
                                       "extract_id bigint, started_at timestamp_ntz, since_ts timestamp_ntz")
    pages = pages.join(F.broadcast(of_runs.select("extract_id")), "extract_id", "left_semi")
    checked = validated_records(pages, of_runs, dedupe_pages=False).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        try:
            rejected = _by_run(checked.where(~F.col("valid")).groupBy("extract_id").agg(F.count("*")))
        except Exception:
            if len(runs) == 1:
                entries.append(_entry(runs[0]))
                raise
            middle = len(runs) // 2
            _load(wh, pages, runs[:middle], entries)
            _load(wh, pages, runs[middle:], entries)
            return
        outcomes = {r["extract_id"]: r for r in scan_summary(pages, of_runs).collect()}
        raw, valid = wh.read(*RAW_TABLE, schema=RAW_SCHEMA), checked.where("valid")
        sent = _by_run(valid.groupBy("extract_id").agg(F.count_distinct("id")))
        first = valid.groupBy("id").agg(F.min(F.struct("started_at", "extract_id")).alias("run"))
        inserted = _by_run(first.join(raw.select("id"), "id", "left_anti").groupBy("run.extract_id").agg(F.count("*")))
        for run in runs:
            key, entry = run["extract_id"], _entry(run)
            new = inserted.get(key, 0)
            entry.update({k: outcomes[key][k] for k in ("status", "pages", "records")}, rejected=rejected.get(key, 0),
                         inserted=new, refreshed=sent.get(key, 0) - new)
            entries.append(entry)
        if rejected:
            wh.write(*REJECTED_TABLE, rejected_records(checked), append_to=NEWEST)
        if sent:
            stamps = _stamps(raw, pages, [r["extract_id"] for r in runs if r["extract_id"] in sent])
            by_run = wh.spark.createDataFrame(list(stamps.items()), "extract_id bigint, _loaded_at timestamp_ntz")
            merge_records(wh, valid.join(F.broadcast(by_run), "extract_id"), max(stamps.values()))
    finally:
        checked.unpersist()


def _by_run(counts: DataFrame) -> dict[int, int]:
    return {r[0]: r[1] for r in counts.collect()}


def _stamps(raw: DataFrame, pages: DataFrame, runs: list[int]) -> dict[int, dt.datetime]:
    """Each run's load stamp: its newest fetch time, moved past the stamps before it if needed."""
    fetched = _by_run(pages.groupBy("extract_id").agg(F.max("fetched_at")))
    last, stamps = high_water_mark(raw, "_loaded_at"), {}
    for run in runs:
        stamp = fetched[run] or dt.datetime(1970, 1, 1)
        last = stamps[run] = stamp if last is None or stamp > last else last + dt.timedelta(microseconds=1)
    return stamps
