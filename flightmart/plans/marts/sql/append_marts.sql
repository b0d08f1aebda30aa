WITH
runs (origin, run_no) AS (VALUES ('prior', 1), ('present', 2)),
p AS (SELECT run_no, passenger_id FROM all_passengers JOIN runs USING (origin)),
a AS (SELECT run_no, airport_code FROM all_airports JOIN runs USING (origin)),
appended AS (
    SELECT run_no, 'dim_passengers' AS table_name, 1 AS counted FROM p
    UNION ALL
    SELECT run_no, 'dim_airports', 1 FROM a
    UNION ALL
    SELECT runs.run_no, 'fact_flights', 1
    FROM all_flights JOIN runs USING (origin) JOIN p USING (passenger_id) JOIN a USING (airport_code)
    WHERE p.run_no <= runs.run_no AND a.run_no <= runs.run_no
    UNION ALL
    SELECT run_no, unnest(['dim_passengers', 'dim_airports', 'fact_flights']), 0 FROM runs
)
SELECT
    run_no, table_name,
    sum(counted)::BIGINT AS rows_appended,
    (sum(sum(counted)) OVER (PARTITION BY table_name ORDER BY run_no))::BIGINT AS row_count,
    row_count AS distinct_keys
FROM appended
GROUP BY run_no, table_name
