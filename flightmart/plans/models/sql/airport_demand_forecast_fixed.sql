SELECT days.airport_code, forecast_date, count(departure_date) AS actual_flights
FROM (
    SELECT airport_code, DATE '2024-01-31' + unnest(range(14))::INT AS forecast_date
    FROM (SELECT DISTINCT airport_code FROM arrivals WHERE departure_date < DATE '2024-01-31')
) days
LEFT JOIN arrivals a ON a.airport_code = days.airport_code AND departure_date = forecast_date
GROUP BY days.airport_code, forecast_date
