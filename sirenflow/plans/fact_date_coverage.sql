-- Fact rows by calendar coverage as of 2025-12-20, in DuckDB.
WITH f AS (
    SELECT incident_date::DATE AS d,
           CASE WHEN incident_date IS NULL THEN 'null_date'
                WHEN incident_date::DATE < DATE '2000-01-01' THEN 'before_dimension'
                WHEN incident_date::DATE > DATE '2025-12-20' THEN 'after_as_of'
                ELSE 'matched' END AS reason
    FROM stg_incidents
)
SELECT reason, count(*)::BIGINT AS units, min(d) AS first_date, max(d) AS last_date FROM f GROUP BY 1
