-- Dimension values differing only in case or surrounding spaces, in DuckDB over raw_incidents.
WITH v AS (
    SELECT 'city' AS column_name, city AS value FROM raw_incidents
    UNION ALL SELECT 'battalion', battalion FROM raw_incidents
    UNION ALL SELECT 'station_area', station_area FROM raw_incidents
    UNION ALL SELECT 'supervisor_district', supervisor_district FROM raw_incidents
    UNION ALL SELECT 'neighborhood_district', neighborhood_district FROM raw_incidents
), n AS (
    SELECT column_name, value, count(*) AS c FROM v WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT column_name, lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS normal_form,
       list_sort(list(value)) AS variants, sum(c)::BIGINT AS rows
FROM n GROUP BY 1, 2 HAVING count(*) >= 2
