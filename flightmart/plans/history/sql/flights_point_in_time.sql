SELECT f.passenger_id, departure_date, airport_code, passenger_key, v.age, v.nationality
FROM (SELECT *, row_number() OVER () AS flight FROM flights) f
LEFT JOIN passenger_versions v
    ON v.passenger_id = f.passenger_id
    AND _valid_from <= departure_date
    AND coalesce(_valid_to, 'infinity'::TIMESTAMP) > departure_date
QUALIFY 1 = row_number() OVER (PARTITION BY flight ORDER BY _valid_from DESC, passenger_key DESC)
