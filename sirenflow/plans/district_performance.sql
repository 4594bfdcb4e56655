-- District report over the trailing window, in DuckDB over stg_incidents.
-- The window opens 30 days before the as-of date 2025-12-20.
WITH s AS (
    SELECT date_trunc('day', incident_date)::TIMESTAMP AS day, supervisor_district, battalion,
           (epoch_us(arrival_dttm) - epoch_us(alarm_dttm))::HUGEINT AS us
    FROM stg_incidents
    WHERE incident_date IS NOT NULL AND supervisor_district IS NOT NULL AND battalion IS NOT NULL
), cells AS (
    SELECT day, supervisor_district, battalion, count(*)::HUGEINT AS n,
           CASE WHEN count(us) > 0 THEN
             sign(sum(us)) * ((2 * abs(sum(us)) * 10000 + count(us)) // (2 * count(us))) END AS m,
           (count(*) FILTER (WHERE us > 300000000))::HUGEINT AS d
    FROM s GROUP BY ALL
), w AS (
    SELECT * FROM cells WHERE day >= TIMESTAMP '2025-11-20 00:00:00'
), g AS (
    SELECT supervisor_district, sum(n) AS n, count(DISTINCT day)::HUGEINT AS days,
           sum(m) AS sm, count(m)::HUGEINT AS nm, sum(d) AS d
    FROM w GROUP BY 1
)
SELECT supervisor_district, n::BIGINT AS total_incidents,
       ((2 * n * 100 + days) // (2 * days))::DOUBLE / 100 AS avg_daily_incidents,
       CASE WHEN nm > 0 THEN
         (sign(sm) * ((2 * abs(sm) + nm * 100000000) // (2 * nm * 100000000)))::DOUBLE / 100 END
         AS avg_response_time_seconds,
       ((2 * d * 10000 + n) // (2 * n))::DOUBLE / 100 AS delayed_response_percentage
FROM g
ORDER BY total_incidents DESC, supervisor_district
