WITH counted AS (
    SELECT origin, role_name, 'airports' AS statement_name, continent_name AS group_value, count(*) AS total
    FROM all_airports JOIN role_scopes ON continent IS NULL OR continent = continent_code
    GROUP BY ALL
    UNION ALL
    SELECT origin, role_name, 'flights', flight_status, count(*)
    FROM all_facts JOIN role_scopes ON continent IS NULL OR continent = continent_code
    GROUP BY ALL
    UNION ALL
    SELECT origin, role_name, 'passengers', nationality, count(DISTINCT passenger_id)
    FROM all_facts JOIN role_scopes ON continent IS NULL OR continent = continent_code
    GROUP BY ALL
)
SELECT CASE origin WHEN 'prior' THEN 1 ELSE 2 END AS load_no, * EXCLUDE (origin)
FROM counted
WHERE origin IN ('prior', 'present')
