SELECT
    passenger_id, airport_code AS arrival_airport_code, departure_date, pilot_name, flight_status,
    ticket_type, passenger_status
FROM flights
