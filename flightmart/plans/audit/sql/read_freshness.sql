SELECT
    query_id, r.table_name, start_time, log_id, loaded_at,
    date_diff('second', date_trunc('second', loaded_at), date_trunc('second', start_time)) AS age_sec
FROM table_reads r
ASOF LEFT JOIN (
    SELECT upper(table_name) AS target, finished_at AS loaded_at, max(log_id) AS log_id
    FROM etl_log
    WHERE status = 'SUCCESS'
    GROUP BY 1, 2
) ON upper(r.table_name) = target AND start_time >= loaded_at
