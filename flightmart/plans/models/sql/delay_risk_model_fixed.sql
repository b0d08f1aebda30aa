SELECT DISTINCT
    passenger_id, airport_code, departure_date, pilot_name, flight_status, (NOT is_on_time)::INT AS disrupted
FROM arrivals
WHERE flight_status IN ('On Time', 'Delayed', 'Cancelled') AND departure_date >= DATE '2024-01-01'
