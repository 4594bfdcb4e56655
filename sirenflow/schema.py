"""Incident schemas and field profiles shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Where the raw table lives in the warehouse.
RAW_TABLE = ("raw", "fire_incidents")

# Fields of one incident record as the API sends them, in raw column order.
RECORD_FIELDS = [
    "incident_number", "id", "incident_date", "alarm_dttm", "arrival_dttm",
    "close_dttm", "address", "city", "zipcode", "battalion", "station_area",
    "supervisor_district", "neighborhood_district", "point", "data_loaded_at",
]

TEXT_FIELDS = [
    "incident_number", "id", "address", "city", "zipcode", "battalion",
    "station_area", "supervisor_district", "neighborhood_district",
]
TIME_FIELDS = ["incident_date", "alarm_dttm", "arrival_dttm", "close_dttm", "data_loaded_at"]

# Required fields of the load profile and of the stricter extract profile.
REQUIRED_FIELDS = ["incident_number", "id", "data_loaded_at"]
STRICT_REQUIRED_FIELDS = ["incident_number", "id", "incident_date", "data_loaded_at"]

# Raw table: the record fields plus the warehouse load stamp.
RAW_COLUMNS = RECORD_FIELDS + ["_loaded_at"]
# Staging keeps the same 16 columns with the key first.
STAGING_COLUMNS = ["id", "incident_number"] + RAW_COLUMNS[2:]
# The payload the first-payload upsert never changes once stored.
AUDIT_COLUMNS = ["data_loaded_at", "_loaded_at"]
PAYLOAD_COLUMNS = [c for c in RAW_COLUMNS if c not in AUDIT_COLUMNS]

_TYPES = {**{c: T.StringType() for c in TEXT_FIELDS + ["point"]},
          **{c: T.TimestampNTZType() for c in TIME_FIELDS + ["_loaded_at"]}}

NOT_NULL_RAW = {"incident_number", "id", "data_loaded_at", "_loaded_at"}


def struct_of(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, _TYPES[c], c not in NOT_NULL_RAW) for c in columns])


RAW_SCHEMA = struct_of(RAW_COLUMNS)
STAGING_SCHEMA = struct_of(STAGING_COLUMNS)

FACT_COLUMNS = [
    "incident_id", "incident_number", "incident_date_id", "battalion",
    "supervisor_district", "neighborhood_district", "response_time_seconds",
    "total_time_seconds", "year", "month", "quarter",
]
ROLLUP_COLUMNS = [
    "incident_date_id", "supervisor_district", "battalion", "total_incidents",
    "avg_response_time_seconds", "delayed_responses", "delayed_response_percentage",
]
DATE_DIM_COLUMNS = ["date_id", "year", "month", "day", "quarter", "day_of_week", "is_weekend"]

# Response times strictly above this many seconds count as delayed.
DELAY_THRESHOLD_SECONDS = 300
# Reports look back this many days from the as-of date, inclusive.
REPORT_LOOKBACK_DAYS = 30
# The date dimension starts here.
CALENDAR_START = "2000-01-01"
