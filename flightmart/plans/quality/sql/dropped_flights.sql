SELECT
    CASE
        WHEN passenger_id IS NULL THEN 'no_passenger'
        WHEN departure_date IS NULL THEN 'no_date'
        WHEN NOT regexp_full_match(departure_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            OR departure_date LIKE '%0000'
            OR try_strptime(departure_date, '%m/%d/%Y') IS NULL THEN 'bad_date'
        WHEN arrival_airport IS NULL THEN 'no_airport'
    END AS reason,
    _source_file, _loaded_at, row_no, passenger_id, departure_date, arrival_airport
FROM raw_flights
WHERE reason IS NOT NULL
