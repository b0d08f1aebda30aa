SELECT
    user_name, window_start,
    window_start + INTERVAL 10 MINUTE AS window_end,
    count(*) AS failures,
    min(start_time) AS first_at,
    max(start_time) AS last_at
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, start_time) - to_minutes(unnest([0, 5])) AS window_start
    FROM logged_queries
    WHERE execution_status = 'FAIL' AND user_name IS NOT NULL
)
GROUP BY user_name, window_start
HAVING count(*) >= 5
