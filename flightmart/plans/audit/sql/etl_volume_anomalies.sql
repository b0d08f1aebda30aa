SELECT
    log_id, job_name, table_name, started_at, rows_affected,
    list_sort(recent)[4] AS baseline_rows,
    CASE
        WHEN 2 * rows_affected::HUGEINT < baseline_rows THEN 'drop'
        WHEN rows_affected > 2 * baseline_rows::HUGEINT THEN 'spike'
    END AS direction
FROM (
    SELECT *, list(rows_affected) OVER (
        PARTITION BY job_name, table_name ORDER BY started_at, log_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS recent
    FROM etl_log
    WHERE status = 'SUCCESS'
)
WHERE len(recent) = 7 AND direction IS NOT NULL
