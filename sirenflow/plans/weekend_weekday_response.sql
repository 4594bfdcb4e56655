-- Response per quarter on weekends and weekdays via the calendar to 2025-12-20, in DuckDB.
WITH f AS (
    SELECT incident_date::DATE AS d, epoch_us(arrival_dttm) - epoch_us(alarm_dttm) AS us
    FROM stg_incidents
    WHERE incident_date::DATE BETWEEN DATE '2000-01-01' AND DATE '2025-12-20'
), g AS (
    SELECT year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter, dayofweek(d) IN (0, 6) AS is_weekend,
           count(*)::HUGEINT AS n, count(us)::HUGEINT AS nu, sum(us::HUGEINT) AS su,
           (count(*) FILTER (WHERE us > 300000000))::HUGEINT AS dl
    FROM f GROUP BY ALL
)
SELECT year, quarter, is_weekend, n::BIGINT AS units, nu::BIGINT AS with_response,
       CASE WHEN nu > 0 THEN (sign(su) * ((2 * abs(su) + nu * 10000) // (2 * nu * 10000)))::DOUBLE / 100 END
         AS avg_response_seconds,
       ((2 * dl * 10000 + n) // (2 * n))::DOUBLE / 100 AS delayed_pct
FROM g
