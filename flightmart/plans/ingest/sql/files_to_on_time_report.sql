SELECT
    airport_name, country_name,
    count(*) AS total_flights,
    count(*) FILTER (is_on_time) AS on_time,
    count(*) FILTER (is_delayed) AS delayed,
    (2000 * on_time + total_flights) // (2 * total_flights) / 10 AS on_time_pct
FROM all_facts
WHERE origin = 'landed'
GROUP BY airport_name, country_name
ORDER BY total_flights DESC, airport_name, country_name
LIMIT 10
