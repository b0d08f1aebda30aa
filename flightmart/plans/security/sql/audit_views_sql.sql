SELECT
    policy_name,
    bound.table_name,
    bindings,
    count(DISTINCT query_id) AS queries,
    count(DISTINCT user_name) AS users,
    count(DISTINCT upper(role_name)) AS roles,
    max(start_time) AS last_read_at
FROM (
    SELECT policy_name, upper(table_name) AS table_name, count(*) AS bindings
    FROM access_policies JOIN policy_bindings ON policy_name = constraint_name
    WHERE policy_database = 'FLIGHT_DB'
    GROUP BY ALL
) bound
LEFT JOIN table_reads ON upper(table_reads.table_name) = bound.table_name AND start_time >= TIMESTAMP '2024-01-16'
GROUP BY ALL
