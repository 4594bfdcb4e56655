-- Districts ranked within each month by their delayed share, in DuckDB.
WITH g AS (
    SELECT date_trunc('month', incident_date)::DATE AS month, supervisor_district, count(*)::HUGEINT AS units,
           (count(*) FILTER (WHERE epoch_us(arrival_dttm) - epoch_us(alarm_dttm) > 300000000))::HUGEINT AS delayed
    FROM stg_incidents
    WHERE incident_date IS NOT NULL AND supervisor_district IS NOT NULL
    GROUP BY ALL
)
SELECT month, supervisor_district, units::BIGINT AS units, delayed::BIGINT AS delayed,
       ((2 * delayed * 10000 + units) // (2 * units))::DOUBLE / 100 AS delayed_pct,
       dense_rank() OVER (PARTITION BY month ORDER BY delayed::DOUBLE / units DESC)::INTEGER AS delay_rank
FROM g
