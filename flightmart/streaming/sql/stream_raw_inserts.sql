SELECT if(_loaded_at < TIMESTAMP '2024-01-01', 1, 2) AS consumption_no, 'INSERT' AS _action, *
FROM raw_flights
