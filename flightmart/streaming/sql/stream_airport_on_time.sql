SELECT
    airport_code, flight_month,
    count(*) AS total_flights,
    count(*) FILTER (is_on_time) AS on_time,
    count(*) FILTER (is_delayed) AS delayed,
    (2000 * on_time + total_flights) // (2 * total_flights) / 10 AS on_time_pct
FROM arrivals
GROUP BY airport_code, flight_month
