SELECT DISTINCT passenger_id, airport_code, departure_date, pilot_name, flight_status, ticket_type
FROM flights
