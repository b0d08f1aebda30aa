SELECT
    role_name, airport_code,
    continent_code AS own_continent,
    count(*) AS exposed_flights,
    count(DISTINCT passenger_id) AS exposed_passengers
FROM arrivals
JOIN (
    SELECT DISTINCT role_name, continent, airport_code
    FROM airports JOIN role_scopes ON continent = continent_code
) USING (airport_code)
WHERE continent_code IS DISTINCT FROM continent
GROUP BY role_name, airport_code, continent_code
