-- The read as of 2024-01-10 lies before the retention and has no rows.
SELECT DISTINCT as_of, snapshot_at, passenger_id, first_name, last_name, gender, age, nationality
FROM (
    VALUES (TIMESTAMP '2024-01-16', TIMESTAMP '2024-01-15'), (TIMESTAMP '2024-02-12', TIMESTAMP '2024-02-12')
) AS moments (as_of, snapshot_at)
JOIN cleaned ON _loaded_at <= snapshot_at
WHERE passenger_id IS NOT NULL
