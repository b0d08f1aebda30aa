SELECT * FROM etl_log ORDER BY started_at, log_id
