SELECT
    user_name, role_name, table_name,
    count(*) AS queries,
    count(DISTINCT start_time::DATE) AS active_days,
    coalesce(sum(q.rows_produced), 0)::BIGINT AS rows_produced,
    coalesce(sum(q.bytes_scanned), 0)::BIGINT AS bytes_scanned,
    min(start_time) AS first_at,
    max(start_time) AS last_at
FROM successful_queries q
WHERE start_time >= TIMESTAMP '2024-01-16'
GROUP BY user_name, role_name, table_name
