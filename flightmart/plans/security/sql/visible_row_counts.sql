SELECT
    role_name,
    unnest(['dim_passengers', 'dim_airports', 'fact_flights']) AS table_name,
    unnest([
        CASE
            WHEN continent IS NULL THEN (SELECT count(*) FROM passengers)
            ELSE (
                SELECT count(DISTINCT (passenger_id, first_name, last_name, gender, age, nationality))
                FROM facts
                WHERE continent_code = continent
            )
        END,
        (SELECT count(*) FROM airports WHERE continent IS NULL OR continent_code = continent),
        (SELECT count(*) FROM facts WHERE continent IS NULL OR continent_code = continent)
    ]) AS row_count
FROM role_scopes
UNION ALL
SELECT 'PUBLIC', unnest(['dim_passengers', 'dim_airports', 'fact_flights']), 0
