SELECT role_name, passenger_id, airport_code, continent_code, departure_date, flight_status
FROM flights
JOIN (
    SELECT upper(e.role_name) AS role_name, bool_or(all_rows) AS sees_all, list(e.continent_code) AS codes
    FROM entitlements e
    WHERE e.role_name IS NOT NULL
    GROUP BY 1
) ON sees_all OR list_contains(codes, continent_code)
