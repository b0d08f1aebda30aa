SELECT
    query_id, user_name, r.table_name, start_time,
    count(*) AS loads,
    count(*) FILTER (status <> 'SUCCESS') AS failed_loads,
    min(log_id) AS first_log_id
FROM table_reads r
JOIN etl_log l
    ON upper(l.table_name) = upper(r.table_name)
    AND started_at <= greatest(start_time, end_time)
    AND finished_at > start_time
GROUP BY query_id, user_name, r.table_name, start_time
