-- Load and response by weekday (Sunday 0) and hour of alarm, in DuckDB.
WITH s AS (
    SELECT dayofweek(alarm_dttm)::INTEGER AS day_of_week, hour(alarm_dttm)::INTEGER AS hour, incident_number,
           (epoch_us(arrival_dttm) - epoch_us(alarm_dttm))::HUGEINT AS us
    FROM stg_incidents WHERE alarm_dttm IS NOT NULL
), g AS (
    SELECT day_of_week, hour, count(*)::HUGEINT AS n, count(DISTINCT incident_number) AS inc,
           sum(us) AS su, count(us)::HUGEINT AS nu, (count(*) FILTER (WHERE us > 300000000))::HUGEINT AS d
    FROM s GROUP BY ALL
)
SELECT day_of_week, hour, n::BIGINT AS units, inc::BIGINT AS incidents,
       CASE WHEN nu > 0 THEN (sign(su) * ((2 * abs(su) + nu * 10000) // (2 * nu * 10000)))::DOUBLE / 100 END
         AS avg_response_seconds,
       ((2 * d * 10000 + n) // (2 * n))::DOUBLE / 100 AS delayed_pct
FROM g
