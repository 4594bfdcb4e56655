"""The paged API source over file pages the test writes."""

# Every record, page body and error page in this file is made up for the tests.

import json
import os
import tempfile

from sirenflow.sources import pages as page_source
from sirenflow.sources.paged_api import register


def _write_pages(folder, records, size):
    for start in range(0, len(records), size):
        with open(os.path.join(folder, f"{start}.json"), "w") as fh:
            json.dump(records[start:start + size], fh)


def _read(spark, folder, size, tasks):
    register(spark)
    return (spark.read.format("paged_json").option("url", f"file://{folder}/{{offset}}.json")
            .option("page_size", size).option("extract_id", 9).option("partitions", tasks).load())


def test_five_records_three_pages_any_task_count(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    recs = [{"incident_number": "N", "id": f"I{i}", "data_loaded_at": "2024-01-01"} for i in range(5)]
    _write_pages(folder, recs, 2)
    for tasks in (1, 2, 5):
        pages = _read(spark, folder, 2, tasks)
        got = page_source.counted_records(pages, None).collect()
        assert sorted(json.loads(r.record)["id"] for r in got) == [f"I{i}" for i in range(5)]
        summary = page_source.scan_summary(pages, pages.select("extract_id").distinct()).collect()[0]
        assert (summary.status, summary.records) == ("complete", 5)


def test_first_page_empty_gives_no_rows(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    pages = _read(spark, folder, 2, 3)
    assert page_source.counted_records(pages, None).count() == 0


def test_lookback_bound_is_whole_seconds():
    import datetime as dt
    from sirenflow.sources.paged_api import lookback_since
    assert lookback_since(dt.datetime(2025, 12, 20, 3, 21, 23, 468417)) == "2025-11-20T03:21:23"
