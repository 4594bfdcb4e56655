-- Days from incident date to publication and to load, in DuckDB over raw_incidents.
WITH r AS (
    SELECT (data_loaded_at::DATE - incident_date::DATE)::INTEGER AS lag_days,
           (_loaded_at::DATE - incident_date::DATE)::INTEGER AS load_days
    FROM raw_incidents WHERE incident_date IS NOT NULL
), g AS (
    SELECT lag_days, count(*)::HUGEINT AS n, max(load_days) AS load_after_days_max FROM r GROUP BY 1
)
SELECT lag_days, n::BIGINT AS rows,
       ((2 * n * 10000 + sum(n) OVER ()) // (2 * sum(n) OVER ()))::DOUBLE / 100 AS share_pct,
       load_after_days_max::INTEGER AS load_after_days_max
FROM g
