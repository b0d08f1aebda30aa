SELECT
    role_name, passenger_id, airport_code, continent_code, departure_date, pilot_name, flight_status,
    ticket_type
FROM facts JOIN role_scopes ON continent IS NULL OR continent = continent_code
WHERE role_name <> 'SYSADMIN'
