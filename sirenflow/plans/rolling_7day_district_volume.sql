-- Zero-filled daily units per district with a trailing seven-day total, in DuckDB.
WITH d AS (
    SELECT supervisor_district, incident_date::DATE AS day, count(*) AS n
    FROM stg_incidents WHERE incident_date IS NOT NULL AND supervisor_district IS NOT NULL GROUP BY 1, 2
), span AS (SELECT supervisor_district, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1),
cal AS (
    SELECT supervisor_district, unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day FROM span
), f AS (
    SELECT cal.supervisor_district, cal.day, coalesce(d.n, 0) AS day_units
    FROM cal LEFT JOIN d USING (supervisor_district, day)
)
SELECT supervisor_district, day, day_units::BIGINT AS day_units,
       (sum(day_units) OVER (PARTITION BY supervisor_district ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::BIGINT
         AS rolling_7d
FROM f
