-- Exact nearest-rank median and 90th percentile per battalion, in DuckDB.
WITH v AS (
    SELECT battalion, (epoch_us(arrival_dttm) - epoch_us(alarm_dttm)) AS us
    FROM stg_incidents
    WHERE battalion IS NOT NULL AND arrival_dttm IS NOT NULL AND alarm_dttm IS NOT NULL
), r AS (
    SELECT battalion, us, row_number() OVER (PARTITION BY battalion ORDER BY us) AS k,
           count(*) OVER (PARTITION BY battalion) AS n
    FROM v
)
SELECT battalion, max(n)::BIGINT AS n,
       (max(us) FILTER (WHERE k = ceil(0.5 * n))::DECIMAL(38,0) / 1000000)::DECIMAL(18,6) AS p50_seconds,
       (max(us) FILTER (WHERE k = ceil(0.9 * n))::DECIMAL(38,0) / 1000000)::DECIMAL(18,6) AS p90_seconds
FROM r GROUP BY 1
