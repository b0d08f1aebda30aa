SELECT
    row_number() OVER (
        ORDER BY passenger_id, first_name NULLS FIRST, last_name NULLS FIRST, gender NULLS FIRST,
            age NULLS FIRST, nationality NULLS FIRST
    ) AS passenger_key,
    *
FROM passengers
