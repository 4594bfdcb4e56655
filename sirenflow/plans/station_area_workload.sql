-- Workload per station area, in DuckDB.
WITH s AS (
    SELECT station_area, incident_number, (epoch_us(close_dttm) - epoch_us(alarm_dttm))::HUGEINT AS t
    FROM stg_incidents
), g AS (
    SELECT station_area, count(*) AS units, count(DISTINCT incident_number) AS inc,
           sum(t) FILTER (WHERE t >= 0) AS st, (count(t) FILTER (WHERE t >= 0))::HUGEINT AS nt,
           count(*) FILTER (WHERE t < 0) AS neg
    FROM s GROUP BY ALL
)
SELECT station_area, units::BIGINT AS units, inc::BIGINT AS incidents,
       coalesce(((2 * coalesce(st, 0) * 100 + 3600000000) // 7200000000)::DOUBLE / 100, 0.0) AS busy_hours,
       CASE WHEN nt > 0 THEN ((2 * st * 100 + nt * 60000000) // (2 * nt * 60000000))::DOUBLE / 100 END
         AS avg_total_minutes,
       neg::BIGINT AS negative_totals
FROM g
