"""A Spark data source that fetches a paged JSON API on the executors.

    spark.dataSource.register(PagedJsonSource)
    pages = (spark.read.format("paged_json")
             .option("url", "https://host/resource.json").option("page_size", 50000)
             .option("started_at", "2025-12-20T03:21:23.468417").option("extract_id", 7)
             .option("partitions", 4).load())

The result has the landed-page shape (extract_id, page_no, page_offset,
status, fetched_at, body), so it can be written as `api_pages` and fed to the
ingest unchanged. Task i of n fetches pages i, i+n, i+2n, ... and stops at the
first empty page or non-200 response, which it keeps as a row. Requests ask
for a stable order by id, so pages neither overlap nor skip rows. `partitions`
caps the parallel load on the API; a failed task is retried by Spark.
Without a `since` option the bound is `started_at` minus `lookback_days`
(30), cut to whole seconds, and records dated on or after it are requested.

For `file://` URLs the `url` is a template with `{offset}` and `{limit}`, and a
missing file reads as an empty page; this serves landed copies and tests.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_DDL = ("extract_id bigint, page_no int, page_offset bigint, status int, "
            "fetched_at timestamp_ntz, body string")

# Days an extraction looks back from its start.
LOOKBACK_DAYS = 30


def lookback_since(started_at: dt.datetime, days: int = LOOKBACK_DAYS) -> str:
    """The API's date bound: `days` before the run start, cut to whole seconds."""
    return (started_at - dt.timedelta(days=days)).strftime("%Y-%m-%dT%H:%M:%S")


def _fetch(url: str, offset: int, limit: int, since: str | None, timeout: float) -> tuple[int, str]:
    if url.startswith("file://"):
        path = url.format(offset=offset, limit=limit)[len("file://"):]
        try:
            with open(path, encoding="utf-8") as fh:
                return 200, fh.read()
        except FileNotFoundError:
            return 200, "[]"
    params = {"$limit": limit, "$offset": offset, "$order": "id"}
    if since:
        params["$where"] = f"incident_date >= '{since}'"
    full = url + ("&" if "?" in url else "?") + urllib.parse.urlencode(params)
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def _is_empty(body: str) -> bool:
    try:
        return json.loads(body) == []
    except ValueError:
        return False


class PagedJsonReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.page_size = int(options.get("page_size", 50000))
        self.since = options.get("since")
        if self.since is None and options.get("started_at"):
            started = dt.datetime.fromisoformat(options["started_at"])
            self.since = lookback_since(started, int(options.get("lookback_days", LOOKBACK_DAYS)))
        self.extract_id = int(options.get("extract_id", 0))
        self.tasks = max(1, int(options.get("partitions", 4)))
        self.timeout = float(options.get("timeout", 180))

    def partitions(self):
        return [InputPartition(i) for i in range(self.tasks)]

    def read(self, partition):
        page = partition.value
        while True:
            offset = page * self.page_size
            status, body = _fetch(self.url, offset, self.page_size, self.since, self.timeout)
            yield (self.extract_id, page, offset, status, dt.datetime.now(), body)
            if status != 200 or _is_empty(body):
                return
            page += self.tasks


class PagedJsonSource(DataSource):
    """Paged JSON API read by limit and offset; see the module docstring."""

    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> str:
        return PAGE_DDL

    def reader(self, schema):
        return PagedJsonReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(PagedJsonSource)
