WITH days AS (
    SELECT airport_code, departure_date, count(*) AS flown, count(*) FILTER (is_on_time) AS punctual
    FROM arrivals
    GROUP BY ALL
)
SELECT
    d.airport_code, d.departure_date,
    d.flown AS day_flights,
    sum(span.flown)::BIGINT AS total_flights,
    sum(span.punctual)::BIGINT AS on_time,
    (2000 * on_time + total_flights) // (2 * total_flights) / 10 AS on_time_pct
FROM days d
JOIN days span
    ON span.airport_code = d.airport_code AND d.departure_date - span.departure_date BETWEEN 0 AND 27
GROUP BY d.airport_code, d.departure_date, d.flown
