SELECT
    user_name,
    start_time::DATE AS activity_date,
    count(*) AS queries,
    count(*) FILTER (execution_status = 'FAIL') AS failed_queries,
    coalesce(sum(q.rows_produced), 0)::BIGINT AS rows_produced,
    coalesce(sum(q.bytes_scanned), 0)::BIGINT AS bytes_scanned
FROM logged_queries q
WHERE database_name = 'FLIGHT_DB' AND user_name IS NOT NULL
GROUP BY 1, 2
