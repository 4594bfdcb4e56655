-- Response-time report in DuckDB over stg_incidents, as of 2025-12-20.
WITH s AS (
    SELECT date_trunc('day', incident_date)::TIMESTAMP AS day, supervisor_district, battalion,
           (epoch_us(arrival_dttm) - epoch_us(alarm_dttm))::HUGEINT AS us
    FROM stg_incidents
    WHERE incident_date IS NOT NULL AND supervisor_district IS NOT NULL AND battalion IS NOT NULL
), cells AS (
    SELECT day, supervisor_district, battalion, count(*)::HUGEINT AS n, sum(us) AS su, count(us)::HUGEINT AS nu,
           (count(*) FILTER (WHERE us > 300000000))::HUGEINT AS d
    FROM s GROUP BY ALL
), m AS (
    SELECT *, CASE WHEN nu > 0 THEN sign(su) * ((2 * abs(su) * 10000 + nu) // (2 * nu)) END AS m10
    FROM cells WHERE day >= TIMESTAMP '2025-11-20 00:00:00'
)
SELECT day, supervisor_district, battalion, n::BIGINT AS total_incidents,
       (sign(m10) * ((2 * abs(m10) + 100000000) // 200000000))::DOUBLE / 100 AS avg_response_time_seconds,
       ((2 * d * 10000 + n) // (2 * n))::DOUBLE / 100 AS delayed_response_percentage
FROM m
ORDER BY day DESC, total_incidents DESC, supervisor_district, battalion
LIMIT 100
