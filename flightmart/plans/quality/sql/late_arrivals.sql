SELECT
    _loaded_at::DATE AS load_date,
    count(*) AS flights,
    count(*) FILTER (lag_days > 1) AS late_flights,
    count(*) FILTER (lag_days < 0) AS future_flights,
    count(DISTINCT departure_date) FILTER (lag_days > 1) AS restated_days,
    max(lag_days) AS max_lag_days
FROM (SELECT *, _loaded_at::DATE - departure_date AS lag_days FROM flights)
GROUP BY 1
