-- Staging refreshed with raw rows loaded after its newest stamp, in DuckDB.
WITH mark AS (SELECT max(_loaded_at) AS m FROM stg_incidents),
b AS (
    SELECT DISTINCT id, incident_number, incident_date, alarm_dttm, arrival_dttm, close_dttm, address, city, zipcode,
           battalion, station_area, supervisor_district, neighborhood_district, point, data_loaded_at, _loaded_at
    FROM raw_incidents, mark WHERE mark.m IS NULL OR _loaded_at > mark.m
)
SELECT * FROM stg_incidents s WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.id = s.id)
UNION ALL
SELECT * FROM b
