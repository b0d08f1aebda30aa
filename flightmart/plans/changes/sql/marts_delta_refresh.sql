SELECT
    f.passenger_id, f.age, f.airport_code, f.airport_name, departure_date, pilot_name, flight_status, ticket_type,
    p.origin IS NULL AS new_passenger,
    a.origin IS NULL AS new_airport
FROM facts f
LEFT JOIN (SELECT * FROM all_passengers WHERE origin = 'prior') p
    ON p.passenger_id = f.passenger_id
    AND (p.first_name, p.last_name, p.gender, p.age, p.nationality)
        IS NOT DISTINCT FROM (f.first_name, f.last_name, f.gender, f.age, f.nationality)
LEFT JOIN (SELECT * FROM all_airports WHERE origin = 'prior') a
    ON a.airport_code = f.airport_code
    AND (a.airport_name, a.country_code, a.country_name, a.continent_code, a.continent_name)
        IS NOT DISTINCT FROM (f.airport_name, f.country_code, f.country_name, f.continent_code, f.continent_name)
