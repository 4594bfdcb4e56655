-- The 20 addresses with the most distinct incidents, in DuckDB.
WITH k AS (
    SELECT upper(regexp_replace(regexp_replace(address, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS address_key,
           incident_number
    FROM stg_incidents WHERE address IS NOT NULL
), g AS (
    SELECT address_key, count(DISTINCT incident_number) AS incidents, count(*) AS units
    FROM k WHERE address_key <> '' GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY incidents DESC, units DESC, address_key))::INTEGER AS rank,
       address_key, incidents::BIGINT AS incidents, units::BIGINT AS units
FROM g
ORDER BY rank
LIMIT 20
