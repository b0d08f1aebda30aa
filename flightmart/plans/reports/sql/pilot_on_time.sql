SELECT
    pilot_name,
    count(DISTINCT airport_code) AS airports,
    count(*) AS total_flights,
    count(*) FILTER (is_on_time) AS on_time,
    count(*) FILTER (is_delayed) AS delayed,
    (2000 * on_time + total_flights) // (2 * total_flights) / 10 AS on_time_pct,
    sum(airport_share) AS expected_on_time
FROM (
    SELECT *, avg((is_on_time IS TRUE)::INT) OVER (PARTITION BY airport_code) AS airport_share FROM arrivals
)
WHERE pilot_name IS NOT NULL
GROUP BY pilot_name
