SELECT
    roles.role_name, sees_all AS all_rows,
    count(query_id) AS queries,
    count(DISTINCT user_name) AS users,
    max(start_time) AS last_used_at,
    queries = 0 AS unused
FROM (
    SELECT upper(e.role_name) AS role_name, bool_or(e.all_rows IS TRUE) AS sees_all
    FROM entitlements e
    WHERE e.role_name IS NOT NULL AND (e.all_rows OR continent_code IS NOT NULL)
    GROUP BY 1
) roles
LEFT JOIN successful_queries q ON upper(q.role_name) = roles.role_name AND start_time >= TIMESTAMP '2024-01-16'
GROUP BY 1, 2
