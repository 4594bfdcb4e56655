-- High-water marks of staging and raw, in DuckDB.
WITH s AS (SELECT max(_loaded_at) AS m, max(incident_date::DATE) AS d FROM stg_incidents)
SELECT s.m AS stg_max_loaded_at, (SELECT max(_loaded_at) FROM raw_incidents) AS raw_max_loaded_at,
       s.d AS stg_max_incident_date,
       (SELECT count(*) FROM raw_incidents r WHERE s.m IS NULL OR r._loaded_at > s.m)::BIGINT AS raw_rows_after_mark
FROM s
