SELECT
    role_name,
    (row_number() OVER (
        PARTITION BY role_name ORDER BY count(*) DESC, airport_name, country_name
    ))::INT AS place,
    airport_name, country_name,
    count(*) AS total_flights,
    count(*) FILTER (is_on_time) AS on_time,
    count(*) FILTER (is_delayed) AS delayed,
    (2000 * on_time + total_flights) // (2 * total_flights) / 10 AS on_time_pct
FROM facts JOIN role_scopes ON continent IS NULL OR continent = continent_code
WHERE role_name <> 'SYSADMIN'
GROUP BY role_name, airport_name, country_name
QUALIFY place <= 10
