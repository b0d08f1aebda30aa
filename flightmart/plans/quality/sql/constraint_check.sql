SELECT *, violations = 0 AS passed
FROM (
    SELECT 'raw_flights', 'not_null', 'passenger_id', count(*), count(*) - count(passenger_id) FROM cleaned
    UNION ALL
    SELECT 'raw_flights', 'not_null', 'airport_code', count(*), count(*) - count(airport_code) FROM cleaned
    UNION ALL
    SELECT 'raw_flights', 'not_null', 'departure_date', count(*), count(*) - count(departure_date)
    FROM cleaned
    UNION ALL
    SELECT
        'raw_flights', 'unique', 'passenger_id,airport_code,departure_date',
        (SELECT count(*) FROM cleaned), count(*)
    FROM (SELECT 1 FROM arrivals GROUP BY passenger_id, airport_code, departure_date HAVING count(*) > 1)
    UNION ALL
    SELECT 'passenger_versions', 'not_null', 'passenger_id', count(*), count(*) - count(passenger_id)
    FROM passenger_versions
    UNION ALL
    SELECT
        'passenger_versions', 'unique', 'passenger_key', (SELECT count(*) FROM passenger_versions), count(*)
    FROM (SELECT 1 FROM passenger_versions GROUP BY passenger_key HAVING count(passenger_key) > 1)
    UNION ALL
    SELECT
        'passenger_versions', 'unique_current', 'passenger_id',
        (SELECT count(*) FROM passenger_versions WHERE _is_current), count(*)
    FROM (
        SELECT 1 FROM passenger_versions WHERE _is_current
        GROUP BY passenger_id HAVING count(passenger_id) > 1
    )
) AS checks (table_name, check_name, column_names, checked_rows, violations)
