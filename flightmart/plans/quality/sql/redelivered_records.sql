SELECT
    _source_file,
    count(*) AS flights,
    count(*) FILTER (delivery = 1) AS new_flights,
    count(*) FILTER (delivery > 1) AS repeated_flights,
    (2000 * repeated_flights + count(*)) // (2 * count(*)) / 10 AS repeated_pct
FROM (
    SELECT _source_file, row_number() OVER (
        PARTITION BY passenger_id, airport_code, departure_date, pilot_name, flight_status, ticket_type
        ORDER BY _loaded_at, _source_file
    ) AS delivery
    FROM flights
)
GROUP BY _source_file
