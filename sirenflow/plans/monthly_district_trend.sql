-- Monthly units per district and the change from the previous calendar month, in DuckDB.
WITH g AS (
    SELECT supervisor_district, date_trunc('month', incident_date)::DATE AS month, count(*)::HUGEINT AS units
    FROM stg_incidents
    WHERE incident_date IS NOT NULL AND supervisor_district IS NOT NULL
    GROUP BY ALL
)
SELECT g.supervisor_district, g.month, g.units::BIGINT AS units, p.units::BIGINT AS prev_units,
       CASE WHEN p.units IS NOT NULL THEN
         (sign(g.units - p.units) * ((2 * abs(g.units - p.units) * 10000 + p.units) // (2 * p.units)))::DOUBLE / 100
       END AS change_pct
FROM g LEFT JOIN g AS p
  ON p.supervisor_district = g.supervisor_district AND p.month = (g.month - INTERVAL 1 MONTH)::DATE
