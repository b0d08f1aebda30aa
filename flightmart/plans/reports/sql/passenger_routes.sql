SELECT
    from_airport, to_airport,
    count(*) AS moves,
    count(DISTINCT passenger_id) AS passengers,
    count(*) FILTER (gap_days = 0) AS same_day_moves,
    avg(gap_days) AS avg_gap_days
FROM moves
GROUP BY from_airport, to_airport
