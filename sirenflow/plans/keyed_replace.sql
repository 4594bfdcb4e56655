-- Staging with raw rows loaded from 2025-12-10 replacing rows by id, in DuckDB.
WITH b AS (
    SELECT DISTINCT id, incident_number, incident_date, alarm_dttm, arrival_dttm, close_dttm, address, city, zipcode,
           battalion, station_area, supervisor_district, neighborhood_district, point, data_loaded_at, _loaded_at
    FROM raw_incidents WHERE _loaded_at >= TIMESTAMP '2025-12-10 00:00:00'
)
SELECT * FROM stg_incidents s WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.id = s.id)
UNION ALL
SELECT * FROM b
