SELECT role_name, continent_name, count(*) AS airport_count
FROM airports JOIN role_scopes ON continent IS NULL OR continent = continent_code
GROUP BY role_name, continent_name
