WITH
first_load AS (SELECT * EXCLUDE (_loaded_at, _source_file) FROM raw_flights_prior),
second_load AS (SELECT * EXCLUDE (_loaded_at, _source_file) FROM raw_flights WHERE _loaded_at < TIMESTAMP '2024-01-01'),
third_load AS (SELECT * EXCLUDE (_loaded_at, _source_file) FROM raw_flights WHERE _loaded_at >= TIMESTAMP '2024-01-01')
SELECT 1 AS consumption_no, 'INSERT' AS _action, * FROM first_load
UNION ALL SELECT 2, 'INSERT', * FROM (FROM second_load EXCEPT ALL FROM first_load)
UNION ALL SELECT 2, 'DELETE', * FROM (FROM first_load EXCEPT ALL FROM second_load)
UNION ALL SELECT 3, 'INSERT', * FROM third_load
