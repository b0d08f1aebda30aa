SELECT role_name, table_name, count(*) AS queries
FROM successful_queries
WHERE total_elapsed_time IS NOT NULL
GROUP BY role_name, table_name
