SELECT
    airport_code, airport_name, country_code, country_name, continent_code, continent_name,
    count(*) AS support,
    count(*) OVER (PARTITION BY airport_code) AS versions
FROM cleaned
WHERE airport_code IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
QUALIFY 1 = row_number() OVER (
    PARTITION BY airport_code
    ORDER BY
        list_count([airport_name, country_code, country_name, continent_code, continent_name]) DESC,
        count(*) DESC,
        airport_name, country_code, country_name, continent_code, continent_name
)
