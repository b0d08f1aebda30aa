SELECT
    'sp_load_marts' AS job_name,
    'MARTS' AS layer,
    unnest(['dim_passengers', 'dim_airports', 'fact_flights']) AS table_name,
    'INSERT' AS operation,
    unnest([p, a, f]) AS rows_affected,
    'SUCCESS' AS status,
    format('Marts loaded: passengers={}, airports={}, flights={}', p, a, f) AS message
FROM (
    SELECT
        (SELECT count(*) FROM passengers) AS p,
        (SELECT count(*) FROM airports) AS a,
        (SELECT count(*) FROM facts) AS f
)
