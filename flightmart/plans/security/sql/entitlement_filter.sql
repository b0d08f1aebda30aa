WITH continents AS (
    SELECT continent_code, sum(airport)::BIGINT AS visible_airports, sum(fact)::BIGINT AS visible_facts
    FROM (
        SELECT continent_code, 1 AS airport, 0 AS fact FROM airports
        UNION ALL SELECT continent_code, 0, 1 FROM facts
    )
    GROUP BY continent_code
)
SELECT DISTINCT upper(e.role_name) AS role_name, c.*
FROM continents c JOIN entitlements e ON e.all_rows OR e.continent_code = c.continent_code
WHERE e.role_name IS NOT NULL
