-- Volume, share and mean response per neighborhood, in DuckDB.
WITH g AS (
    SELECT neighborhood_district, count(*)::HUGEINT AS n, count(DISTINCT incident_number) AS inc,
           sum((epoch_us(arrival_dttm) - epoch_us(alarm_dttm))::HUGEINT) AS su,
           count(epoch_us(arrival_dttm) - epoch_us(alarm_dttm))::HUGEINT AS nu
    FROM stg_incidents GROUP BY 1
)
SELECT neighborhood_district, n::BIGINT AS units, inc::BIGINT AS incidents,
       ((2 * n * 10000 + sum(n) OVER ()) // (2 * sum(n) OVER ()))::DOUBLE / 100 AS share_pct,
       CASE WHEN nu > 0 THEN (sign(su) * ((2 * abs(su) + nu * 10000) // (2 * nu * 10000)))::DOUBLE / 100 END
         AS avg_response_seconds
FROM g
