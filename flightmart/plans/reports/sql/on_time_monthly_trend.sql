WITH months AS (
    SELECT
        airport_code, flight_month,
        count(*) AS total_flights,
        count(*) FILTER (is_on_time) AS on_time,
        (2000 * on_time + total_flights) // (2 * total_flights) / 10 AS on_time_pct
    FROM arrivals
    GROUP BY airport_code, flight_month
)
SELECT
    m.*,
    round(m.on_time_pct - earlier.on_time_pct, 1) AS change_points,
    rank() OVER (PARTITION BY m.flight_month ORDER BY m.total_flights DESC) AS traffic_rank
FROM months m
LEFT JOIN months earlier
    ON earlier.airport_code = m.airport_code AND earlier.flight_month + INTERVAL 1 MONTH = m.flight_month
