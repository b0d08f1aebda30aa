SELECT * EXCLUDE (execution_status)
FROM query_history
WHERE (database_name, execution_status) = ('FLIGHT_DB', 'SUCCESS') AND start_time >= TIMESTAMP '2024-01-16'
ORDER BY start_time DESC, query_id
