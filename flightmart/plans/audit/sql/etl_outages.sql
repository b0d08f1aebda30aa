SELECT
    first(log_id ORDER BY started_at, log_id) AS first_log_id,
    job_name, table_name,
    min(started_at) AS began_at,
    count(*) AS failures,
    first(error_message ORDER BY started_at, log_id) AS first_error,
    last(next_finished_at ORDER BY started_at, log_id) AS recovered_at
FROM (
    SELECT
        *,
        count(*) FILTER (status = 'SUCCESS') OVER series AS successes_so_far,
        lead(finished_at) OVER series AS next_finished_at
    FROM etl_log
    WINDOW series AS (PARTITION BY job_name, table_name ORDER BY started_at, log_id)
)
WHERE status <> 'SUCCESS'
GROUP BY job_name, table_name, successes_so_far
