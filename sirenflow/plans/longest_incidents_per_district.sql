-- The five longest unit responses per district, in DuckDB.
WITH t AS (
    SELECT supervisor_district, id, incident_number,
           ((epoch_us(close_dttm) - epoch_us(alarm_dttm))::DECIMAL(38,0) / 1000000)::DECIMAL(18,6) AS total_seconds
    FROM stg_incidents
    WHERE supervisor_district IS NOT NULL AND close_dttm IS NOT NULL AND alarm_dttm IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY supervisor_district ORDER BY total_seconds DESC, id) AS rank FROM t
)
SELECT supervisor_district, rank::INTEGER AS rank, id, incident_number, total_seconds FROM r WHERE rank <= 5
