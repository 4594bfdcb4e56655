-- Staging rebuilt from raw, in DuckDB.
SELECT DISTINCT id, incident_number, incident_date, alarm_dttm, arrival_dttm, close_dttm, address, city, zipcode,
       battalion, station_area, supervisor_district, neighborhood_district, point, data_loaded_at, _loaded_at
FROM raw_incidents
