SELECT
    upper(r.table_name) AS table_name,
    upper(r.role_name) AS role_name,
    count(*) AS queries,
    count(DISTINCT user_name) AS users,
    coalesce(sum(r.rows_produced), 0)::BIGINT AS rows_produced,
    max(start_time) AS last_read_at
FROM table_reads r
WHERE upper(r.table_name) NOT IN (SELECT table_name FROM protected_tables)
GROUP BY 1, 2
