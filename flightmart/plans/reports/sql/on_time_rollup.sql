SELECT
    CASE grouping(continent_code, country_name, airport_name)
        WHEN 0 THEN 'airport' WHEN 1 THEN 'country' WHEN 3 THEN 'continent' ELSE 'all'
    END AS level_name,
    continent_code, country_name, airport_name,
    count(*) AS total_flights,
    count(*) FILTER (is_on_time) AS on_time,
    count(*) FILTER (is_delayed) AS delayed,
    (2000 * on_time + total_flights) // (2 * total_flights) / 10 AS on_time_pct
FROM facts
GROUP BY ROLLUP (continent_code, country_name, airport_name)
HAVING count(*) > 0
