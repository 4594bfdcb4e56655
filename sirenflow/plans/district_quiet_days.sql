-- District-days from 2025-09-01 to 2025-12-19 without any incident, in DuckDB.
WITH d AS (SELECT DISTINCT supervisor_district FROM stg_incidents WHERE supervisor_district IS NOT NULL),
cal AS (SELECT range::DATE AS day FROM range(DATE '2025-09-01', DATE '2025-12-20', INTERVAL 1 DAY)),
seen AS (SELECT DISTINCT supervisor_district, incident_date::DATE AS day FROM stg_incidents
         WHERE supervisor_district IS NOT NULL AND incident_date IS NOT NULL)
SELECT d.supervisor_district, cal.day, dayofweek(cal.day)::INTEGER AS day_of_week,
       dayofweek(cal.day) IN (0, 6) AS is_weekend
FROM d, cal
WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.supervisor_district = d.supervisor_district AND seen.day = cal.day)
