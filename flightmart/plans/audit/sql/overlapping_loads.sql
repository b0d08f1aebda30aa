SELECT l.log_id, l.job_name, l.table_name, l.started_at, count(*) AS other_loads
FROM etl_log l
JOIN etl_log other
    ON other.table_name = l.table_name
    AND other.log_id <> l.log_id
    AND other.started_at <= l.started_at
    AND other.finished_at > l.started_at
GROUP BY ALL
