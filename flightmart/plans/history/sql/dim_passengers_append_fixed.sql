SELECT *, TIMESTAMP '2024-02-15' AS _valid_from, NULL::TIMESTAMP AS _valid_to, true AS _is_current
FROM (
    SELECT * FROM passengers
    EXCEPT
    SELECT passenger_id, first_name, last_name, gender, age, nationality
    FROM passenger_versions
    WHERE _is_current
)
