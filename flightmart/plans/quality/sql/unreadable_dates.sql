SELECT
    _source_file,
    translate(departure_date, '012345678', '999999999') AS date_shape,
    count(*) AS raw_rows,
    min(departure_date) AS example
FROM raw_flights
WHERE departure_date IS NOT NULL
    AND (
        NOT regexp_full_match(departure_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        OR departure_date LIKE '%0000'
        OR try_strptime(departure_date, '%m/%d/%Y') IS NULL
    )
GROUP BY 1, 2
