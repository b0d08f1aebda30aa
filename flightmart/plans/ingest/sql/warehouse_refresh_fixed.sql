SELECT
    'sp_load_raw' AS job_name, 'RAW' AS layer, 'airline_flights' AS table_name, 'COPY_INTO' AS operation,
    count(*) AS rows_affected, 'SUCCESS' AS status
FROM landed_records
WHERE layout = 'csv'
UNION ALL
SELECT 'sp_load_marts', 'MARTS', table_name, 'INSERT', written, 'SUCCESS'
FROM (
    SELECT 'dim_passengers' AS table_name, count(*) AS written FROM all_passengers WHERE origin = 'landed'
    UNION ALL SELECT 'dim_airports', count(*) FROM all_airports WHERE origin = 'landed'
    UNION ALL SELECT 'fact_flights', count(*) FROM all_facts WHERE origin = 'landed'
)
