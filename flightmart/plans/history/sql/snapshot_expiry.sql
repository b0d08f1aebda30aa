SELECT
    snapshot_at, expired,
    count(DISTINCT (passenger_id, first_name, last_name, gender, age, nationality))
        FILTER (passenger_id IS NOT NULL) AS rows_before,
    if(expired, 0, rows_before) AS rows_after
FROM (
    VALUES
        (TIMESTAMP '2024-01-01', true), (TIMESTAMP '2024-01-15', false),
        (TIMESTAMP '2024-01-29', false), (TIMESTAMP '2024-02-12', false)
) AS snapshots (snapshot_at, expired)
LEFT JOIN cleaned ON _loaded_at <= snapshot_at
GROUP BY snapshot_at, expired
