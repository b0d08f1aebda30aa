SELECT
    passenger_id, age, airport_code, airport_name, departure_date, pilot_name, flight_status, ticket_type,
    NULL::VARCHAR AS passenger_status, TIMESTAMP '2024-02-15' AS _loaded_at
FROM facts
