-- Incidents that drew two or more units, in DuckDB.
SELECT incident_number, count(*)::BIGINT AS units, count(DISTINCT battalion)::BIGINT AS battalions,
       min(alarm_dttm) AS first_alarm, min(arrival_dttm) AS first_arrival, max(arrival_dttm) AS last_arrival,
       ((epoch_us(max(arrival_dttm)) - epoch_us(min(arrival_dttm)))::DECIMAL(38,0) / 1000000)::DECIMAL(18,6)
         AS arrival_spread_seconds
FROM stg_incidents
GROUP BY incident_number
HAVING count(*) >= 2
