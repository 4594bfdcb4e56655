"""Named views over the current tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sirenflow.sources.tables import table_path

ROLLUP_VIEW = "fact_incident_aggregations"

# The daily rollup as SQL over the staging table's files. The path stands in
# the text of the view, so the files are listed again on every read.
DAILY_ROLLUP_VIEW_SQL = """
SELECT incident_date_id, supervisor_district, battalion, total_incidents,
       CASE WHEN n_resp > 0 THEN CAST(whole + CAST(
         SIGN(rest) * ((2 * ABS(rest) * 10000000000 + n_resp * 1000000) DIV (2 * n_resp * 1000000))
         AS DECIMAL(22,0)) * 1E-10BD AS DECIMAL(22,10)) END AS avg_response_time_seconds,
       delayed_responses,
       CAST((2 * CAST(delayed_responses AS DECIMAL(38,0)) * 10000 + total_incidents)
            DIV (2 * total_incidents) AS DOUBLE) / 100.0 AS delayed_response_percentage
FROM (
SELECT *, CASE WHEN n_resp > 0 THEN sum_us DIV (n_resp * 1000000) END AS whole,
       CASE WHEN n_resp > 0 THEN sum_us % (n_resp * 1000000) END AS rest
FROM (
  SELECT CAST(CAST(incident_date AS DATE) AS TIMESTAMP_NTZ) AS incident_date_id,
         supervisor_district, battalion,
         COUNT(*) AS total_incidents,
         SUM(CAST(timestampdiff(MICROSECOND, alarm_dttm, arrival_dttm) AS DECIMAL(38,0))) AS sum_us,
         CAST(COUNT(timestampdiff(MICROSECOND, alarm_dttm, arrival_dttm)) AS DECIMAL(38,0)) AS n_resp,
         COUNT_IF(timestampdiff(MICROSECOND, alarm_dttm, arrival_dttm) > 300000000) AS delayed_responses
  FROM {staging}
  WHERE incident_date IS NOT NULL AND supervisor_district IS NOT NULL AND battalion IS NOT NULL
  GROUP BY 1, 2, 3
))
"""


def define_rollup_view(spark: SparkSession, path: str, name: str = ROLLUP_VIEW) -> DataFrame:
    """(Re)define the rollup view over the staging table in a Parquet folder and return it."""
    rollup = DAILY_ROLLUP_VIEW_SQL.format(staging=f"parquet.`{path}`")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {rollup}")
    return spark.table(name)


def publish_rollup_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return define_rollup_view(spark, table_path(data_dir, "stg_incidents"))
