"""Landed API pages: run completeness and decoding into records.

An extract run fetches pages by offset until an empty page. Each response is
landed as one row of `api_pages` (extract_id, page_no, status, fetched_at,
body). A run is complete when a status-200 page with an empty array arrives
before any non-200 page; only complete runs are loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The next JSON number, which no other number sign adjoins, and all that stands before it. Text between
#: numbers is taken in one piece, as records have many strings and few numbers.
UP_TO_NUMBER = (r'\G((?:[^"0-9\-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|-(?![0-9]))*+)'
                r'((?<![0-9.eE+\-])-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+\-]?[0-9]++)?(?![0-9.eE+\-]))')
#: Unicode noncharacters, which no text may contain; they mark where a number began and ended.
OPEN, CLOSE = "\ufdd0", "\ufdd1"


#: Parquet settings for stored pages. Readers take a row group's pages together into memory, and one
#: task decodes them, so groups are kept to a few pages if bodies are long.
PAGE_FILES = {"parquet.block.size": str(16 << 20), "parquet.page.size.row.check.min": "4"}


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per (extract_id, page_no); re-landed copies of a page are dropped."""
    return pages.dropDuplicates(["extract_id", "page_no"])


def is_empty_array(body: Column) -> Column:
    """Whether a body is `[]`, with any white space; the match stops at the first other character."""
    return body.rlike(r"^\s*\[\s*\]\s*\z")


def run_ends(pages: DataFrame) -> DataFrame:
    """Per run, the first page that ends its scan: non-200 or an empty 200 page.

    Columns: extract_id, end_page_no, end_status. Runs without such a page
    have no row.
    """
    ends = pages.where((F.col("status") != 200) | is_empty_array(F.col("body")))
    return (ends.groupBy("extract_id")
            .agg(F.min(F.struct("page_no", "status")).alias("e"))
            .select("extract_id", F.col("e.page_no").alias("end_page_no"),
                    F.col("e.status").alias("end_status")))


def taken_pages(pages: DataFrame) -> DataFrame:
    """Pages up to and including each run's ending page, with the run's outcome.

    Adds `run_status` ('complete', 'failed' or 'incomplete') and `end_page_no`.
    The summary has one small row per run and is broadcast. A shuffle by run
    would leave all pages of a run, and every later step on them, to one task.
    """
    joined = pages.join(F.broadcast(run_ends(pages)), "extract_id", "left")
    status = (F.when(F.col("end_status").isNull(), "incomplete")
              .when(F.col("end_status") == 200, "complete")
              .otherwise("failed"))
    return (joined.where(F.col("end_page_no").isNull() | (F.col("page_no") <= F.col("end_page_no")))
            .withColumn("run_status", status))


def spread(pages: DataFrame) -> DataFrame:
    """Spread page rows over the cluster before their records are decoded.

    A page body holds up to thousands of records, and a Parquet file with one
    row group is one split. Pages are dealt by run and number, which pages
    that were freed of repeats already are, so they move only once.
    """
    return pages if pages.isStreaming else pages.repartition("extract_id", "page_no")


def json_elements(body: Column) -> Column:
    """The elements of a JSON array as compact JSON texts; NULL if it isn't an array.

    Numbers keep their digits as received: they pass the parser as marked
    strings, and lose marks and quotes afterwards.
    """
    marked = F.regexp_replace(body, UP_TO_NUMBER, f'$1"{OPEN}$2{CLOSE}"')

    def received(element: Column) -> Column:
        for mark in ('"' + OPEN, CLOSE + '"'):
            element = F.replace(element, F.lit(mark), F.lit(""))
        # A number that is an element itself has lost its quotes already. Few are, and to translate is slow.
        element = F.when(element.startswith(OPEN), F.translate(element, OPEN + CLOSE, "")).otherwise(element)
        return F.coalesce(element, F.lit("null"))

    return F.transform(F.from_json(marked, "array<string>"), received)


def decode_bodies(pages: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """One row per element of each status-200 page's JSON array.

    Keeps extract_id, page_no, fetched_at and the element's 0-based `pos`;
    `record` is the element as compact JSON text. With `on_malformed="fail"`
    a status-200 body that is not a JSON array stops the job with an error
    naming the page; with "skip" such pages give no rows.
    """
    ok = spread(pages.where(F.col("status") == 200))
    arr = json_elements(F.col("body"))
    if on_malformed == "fail":
        # Not `when(arr.isNull())`: a generator evaluates each mention of the array anew.
        arr = F.coalesce(arr, F.raise_error(F.format_string(
            "page %s/%s has status 200 but its body is not a JSON array",
            F.col("extract_id"), F.col("page_no"))))
    keep = [c for c in pages.columns if c != "body"]
    return ok.select(*keep, F.posexplode(arr).alias("pos", "record")).withColumn(
        "pos", F.col("pos").cast("int"))


def malformed_pages(pages: DataFrame) -> DataFrame:
    """Status-200 pages whose body is not a JSON array (to report, not drop)."""
    return (pages.where((F.col("status") == 200) & F.json_array_length("body").isNull())
            .select("extract_id", "page_no", "fetched_at"))


def landed_records(pages: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Every record of every status-200 page, duplicates kept."""
    return decode_bodies(distinct_pages(pages), on_malformed).select(
        "extract_id", "page_no", "pos", "record", "fetched_at")


def counted_records(pages: DataFrame, runs: DataFrame | None = None,
                    dedupe_pages: bool = True) -> DataFrame:
    """Records of complete runs that precede the run's empty page.

    With `runs`, the run's `started_at` and `since_ts` are attached. Re-landed
    copies of a page repeat identical records at identical positions, which
    the upsert absorbs; `dedupe_pages=False` skips that shuffle where it does
    not change the result.
    """
    src = distinct_pages(pages) if dedupe_pages else pages
    taken = taken_pages(src).where(
        (F.col("run_status") == "complete") & (F.col("page_no") < F.col("end_page_no")))
    recs = decode_bodies(taken.drop("run_status", "end_page_no", "end_status"))
    if runs is not None:
        recs = recs.join(runs.select("extract_id", "started_at", "since_ts"), "extract_id", "left")
    return recs


def scan_summary(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Per extract run: outcome, pages taken, records delivered, first error.

    Record counts come from each body's array length, so bodies are parsed
    once and never exploded.
    """
    taken = taken_pages(distinct_pages(pages))
    per_run = taken.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.when(F.col("status") == 200, F.coalesce(F.json_array_length("body"), F.lit(0)))
              .otherwise(0)).cast("bigint").alias("records"),
        F.first("run_status").alias("status"),
        F.first(F.when(F.col("run_status") == "failed", F.col("end_status")), ignorenulls=True)
        .alias("first_error_status"),
    )
    return (runs.select("extract_id").join(per_run, "extract_id", "left")
            .select("extract_id",
                    F.coalesce("status", F.lit("incomplete")).alias("status"),
                    F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    F.col("first_error_status").cast("int").alias("first_error_status")))
