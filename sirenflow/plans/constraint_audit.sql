-- Declared constraints of raw and staging, in DuckDB.
WITH t AS (
    SELECT 'raw_incidents' AS table_name, id, incident_number, data_loaded_at, _loaded_at FROM raw_incidents
    UNION ALL
    SELECT 'stg_incidents', id, incident_number, data_loaded_at, _loaded_at FROM stg_incidents
), dup AS (
    SELECT table_name, count(*) AS v FROM (
        SELECT table_name, id FROM t WHERE id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1
), nulls AS (
    SELECT table_name, count(*) FILTER (WHERE id IS NULL) AS null_id,
           count(*) FILTER (WHERE incident_number IS NULL) AS null_incident_number,
           count(*) FILTER (WHERE data_loaded_at IS NULL) AS null_data_loaded_at,
           count(*) FILTER (WHERE _loaded_at IS NULL) AS null_loaded_at
    FROM t GROUP BY 1
), checks AS (
    SELECT n.table_name, 'duplicate_id' AS "check", coalesce(d.v, 0) AS v FROM nulls n LEFT JOIN dup d USING (table_name)
    UNION ALL SELECT table_name, 'null_id', null_id FROM nulls
    UNION ALL SELECT table_name, 'null_incident_number', null_incident_number FROM nulls
    UNION ALL SELECT table_name, 'null_data_loaded_at', null_data_loaded_at FROM nulls
    UNION ALL SELECT table_name, 'null_loaded_at', null_loaded_at FROM nulls
)
SELECT table_name, "check", v::BIGINT AS violations, v = 0 AS passed FROM checks
