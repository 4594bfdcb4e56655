-- Units per 0.01-degree cell from stored point text, in DuckDB.
WITH p AS (
    SELECT incident_number, epoch_us(arrival_dttm) - epoch_us(alarm_dttm) AS us,
           string_split(regexp_extract(trim(point), '^\{''type'': ''Point'', ''coordinates'': \[([^\]]*)\]\}$', 1), ',') AS parts
    FROM stg_incidents
    WHERE regexp_matches(trim(point), '^\{''type'': ''Point'', ''coordinates'': \[([^\]]*)\]\}$')
), c AS (
    SELECT incident_number, us,
           floor(TRY_CAST(trim(parts[1]) AS DECIMAL(38,18)) * 100)::INTEGER AS cell_x,
           floor(TRY_CAST(trim(parts[2]) AS DECIMAL(38,18)) * 100)::INTEGER AS cell_y
    FROM p WHERE len(parts) >= 2 AND trim(parts[2]) <> ''
)
SELECT cell_x, cell_y, count(*)::BIGINT AS units, count(DISTINCT incident_number)::BIGINT AS incidents,
       (count(*) FILTER (WHERE us > 300000000))::BIGINT AS delayed
FROM c WHERE cell_x IS NOT NULL AND cell_y IS NOT NULL GROUP BY 1, 2
