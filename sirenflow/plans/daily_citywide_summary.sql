-- One line per incident day for the whole city, in DuckDB.
WITH g AS (
    SELECT incident_date::DATE AS day, count(*)::HUGEINT AS n, count(DISTINCT incident_number) AS inc,
           sum((epoch_us(arrival_dttm) - epoch_us(alarm_dttm))::HUGEINT) AS su,
           count(epoch_us(arrival_dttm) - epoch_us(alarm_dttm))::HUGEINT AS nu,
           (count(*) FILTER (WHERE epoch_us(arrival_dttm) - epoch_us(alarm_dttm) > 300000000))::HUGEINT AS d
    FROM stg_incidents WHERE incident_date IS NOT NULL GROUP BY 1
)
SELECT day, n::BIGINT AS units, inc::BIGINT AS incidents,
       CASE WHEN nu > 0 THEN (sign(su) * ((2 * abs(su) + nu * 10000) // (2 * nu * 10000)))::DOUBLE / 100 END
         AS avg_response_seconds,
       ((2 * d * 10000 + n) // (2 * n))::DOUBLE / 100 AS delayed_pct
FROM g
