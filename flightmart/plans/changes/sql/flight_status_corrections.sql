SELECT flight_month, old_status, new_status, count(*) AS flights
FROM (
    SELECT
        passenger_id, airport_code, departure_date, flight_month,
        first(flight_status ORDER BY _loaded_at DESC, flight_status) AS old_status
    FROM prior_arrivals
    GROUP BY ALL
)
JOIN (
    SELECT
        passenger_id, airport_code, departure_date,
        first(flight_status ORDER BY _loaded_at DESC, flight_status) AS new_status
    FROM arrivals
    GROUP BY ALL
) USING (passenger_id, airport_code, departure_date)
WHERE old_status IS DISTINCT FROM new_status
GROUP BY ALL
