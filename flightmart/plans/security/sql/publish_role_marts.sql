WITH scopes AS (
    SELECT upper(role_name) AS role_name, bool_or(all_rows IS TRUE) AS all_rows, list(continent_code) AS continents
    FROM entitlements
    WHERE role_name IS NOT NULL
    GROUP BY 1
),
copied AS (
    SELECT role_name, passenger_id, first_name, last_name, gender, age, nationality, airport_code
    FROM facts JOIN scopes ON all_rows OR (continent_code IS NOT NULL AND list_contains(continents, continent_code))
    UNION ALL
    SELECT role_name, passengers.*, NULL FROM passengers JOIN scopes ON all_rows
)
SELECT * EXCLUDE (airport_code), count(airport_code) AS facts, count(DISTINCT airport_code) AS airports
FROM copied
GROUP BY ALL
