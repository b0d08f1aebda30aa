WITH
earlier AS (SELECT * EXCLUDE (_loaded_at, _source_file) FROM raw_flights_prior),
later AS (SELECT * EXCLUDE (_loaded_at, _source_file) FROM raw_flights)
SELECT 'INSERT' AS _action, * FROM (FROM later EXCEPT ALL FROM earlier)
UNION ALL
SELECT 'DELETE', * FROM (FROM earlier EXCEPT ALL FROM later)
