-- Daily rollup by day, district and battalion, in DuckDB over stg_incidents.
-- Exact integer arithmetic: microsecond sums, rounding half away from zero.
WITH s AS (
    SELECT date_trunc('day', incident_date)::TIMESTAMP AS incident_date_id,
           supervisor_district, battalion,
           (epoch_us(arrival_dttm) - epoch_us(alarm_dttm))::HUGEINT AS us
    FROM stg_incidents
    WHERE incident_date IS NOT NULL AND supervisor_district IS NOT NULL AND battalion IS NOT NULL
), g AS (
    SELECT incident_date_id, supervisor_district, battalion,
           count(*)::HUGEINT AS n, sum(us) AS su, count(us)::HUGEINT AS nu,
           (count(*) FILTER (WHERE us > 300000000))::HUGEINT AS d
    FROM s GROUP BY ALL
)
SELECT incident_date_id, supervisor_district, battalion,
       n::BIGINT AS total_incidents,
       CASE WHEN nu > 0 THEN
         ((sign(su) * ((2 * abs(su) * 10000 + nu) // (2 * nu)))::DECIMAL(38,0)
           * 0.0000000001::DECIMAL(11,10))::DECIMAL(22,10) END AS avg_response_time_seconds,
       d::BIGINT AS delayed_responses,
       ((2 * d * 10000 + n) // (2 * n))::DOUBLE / 100 AS delayed_response_percentage
FROM g
