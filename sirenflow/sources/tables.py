"""Read the incident tables from a folder of Parquet files.

Each table is `<folder>/<name>.parquet`. Only the declared columns are
selected so the scan's ReadSchema stays minimal and any stray column in the
files is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sirenflow.schema import RAW_COLUMNS, STAGING_COLUMNS

PAGE_COLUMNS = ["extract_id", "page_no", "page_offset", "status", "fetched_at", "body"]
RUN_COLUMNS = ["extract_id", "started_at", "since_ts", "page_limit", "endpoint"]

_COLUMNS = {
    "raw_incidents": RAW_COLUMNS,
    "stg_incidents": STAGING_COLUMNS,
    "api_pages": PAGE_COLUMNS,
    "extract_runs": RUN_COLUMNS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    cols = _COLUMNS.get(name)
    return df.select(*cols) if cols else df


def raw_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_incidents")


def stg_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stg_incidents")


def api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_pages")


def extract_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extract_runs")
