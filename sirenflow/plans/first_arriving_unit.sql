-- First unit on scene per incident, in DuckDB.
WITH a AS (
    SELECT incident_number, id, arrival_dttm,
           row_number() OVER (PARTITION BY incident_number ORDER BY arrival_dttm, id) AS rn
    FROM stg_incidents WHERE arrival_dttm IS NOT NULL
), al AS (SELECT incident_number, min(alarm_dttm) AS first_alarm FROM stg_incidents GROUP BY 1)
SELECT a.incident_number, a.id AS first_unit_id, a.arrival_dttm AS first_arrival, al.first_alarm,
       ((epoch_us(a.arrival_dttm) - epoch_us(al.first_alarm))::DECIMAL(38,0) / 1000000)::DECIMAL(18,6)
         AS response_seconds
FROM a JOIN al USING (incident_number)
WHERE a.rn = 1
