SELECT
    later.*,
    total_flights - coalesce(earlier.flown, 0) AS flights_change,
    on_time - coalesce(earlier.punctual, 0) AS on_time_change
FROM (
    SELECT
        airport_code, flight_month,
        count(*) AS total_flights,
        count(*) FILTER (is_on_time) AS on_time,
        count(*) FILTER (is_delayed) AS delayed
    FROM arrivals
    GROUP BY airport_code, flight_month
) later
LEFT JOIN (
    SELECT airport_code, flight_month, count(*) AS flown, count(*) FILTER (is_on_time) AS punctual
    FROM prior_arrivals
    GROUP BY airport_code, flight_month
) earlier USING (airport_code, flight_month)
