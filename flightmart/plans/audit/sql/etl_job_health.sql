SELECT
    job_name, table_name, run_month, entries,
    entries - successes AS failures,
    (2000 * successes + entries) // (2 * entries) / 10 AS success_pct,
    rows_loaded,
    durations[(successes + 1) // 2] AS median_sec,
    durations[(95 * successes + 99) // 100] AS p95_sec,
    durations[successes] AS max_sec
FROM (
    SELECT
        job_name, table_name,
        date_trunc('month', started_at)::DATE AS run_month,
        count(*) AS entries,
        count(*) FILTER (status = 'SUCCESS') AS successes,
        coalesce(sum(rows_affected) FILTER (status = 'SUCCESS'), 0)::BIGINT AS rows_loaded,
        list_sort(
            list(date_diff('second', date_trunc('second', started_at), date_trunc('second', finished_at)))
                FILTER (status = 'SUCCESS')
        ) AS durations
    FROM etl_log
    GROUP BY 1, 2, 3
)
