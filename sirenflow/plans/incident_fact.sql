-- Incident fact with calendar parts for dates in 2000-01-01 .. 2025-12-20, in DuckDB.
SELECT id AS incident_id, incident_number, incident_date::DATE AS incident_date_id, battalion,
       supervisor_district, neighborhood_district,
       ((epoch_us(arrival_dttm) - epoch_us(alarm_dttm))::DECIMAL(38,0) / 1000000)::DECIMAL(18,6) AS response_time_seconds,
       ((epoch_us(close_dttm) - epoch_us(alarm_dttm))::DECIMAL(38,0) / 1000000)::DECIMAL(18,6) AS total_time_seconds,
       CASE WHEN incident_date::DATE BETWEEN DATE '2000-01-01' AND DATE '2025-12-20' THEN year(incident_date)::INTEGER END AS year,
       CASE WHEN incident_date::DATE BETWEEN DATE '2000-01-01' AND DATE '2025-12-20' THEN month(incident_date)::INTEGER END AS month,
       CASE WHEN incident_date::DATE BETWEEN DATE '2000-01-01' AND DATE '2025-12-20' THEN quarter(incident_date)::INTEGER END AS quarter
FROM stg_incidents
