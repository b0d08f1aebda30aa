SELECT passenger_id, age, airport_code, airport_name, departure_date, pilot_name, flight_status, ticket_type
FROM facts
