WITH
marked AS (
    SELECT
        *,
        coalesce(start_time > lag(start_time) OVER in_time + INTERVAL 30 MINUTE, true) AS opens
    FROM logged_queries
    WHERE database_name = 'FLIGHT_DB' AND user_name IS NOT NULL
    WINDOW in_time AS (PARTITION BY user_name ORDER BY start_time, query_id)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_name ORDER BY start_time, query_id) AS session_no
    FROM marked
)
SELECT
    user_name,
    min(start_time) AS session_start,
    max(start_time) AS session_end,
    count(*) AS queries,
    count(*) FILTER (execution_status = 'FAIL') AS failed_queries,
    coalesce(sum(numbered.bytes_scanned), 0)::BIGINT AS bytes_scanned
FROM numbered
GROUP BY user_name, session_no
