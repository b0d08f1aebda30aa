WITH
earlier AS (SELECT * EXCLUDE (_loaded_at, _source_file) FROM raw_flights_prior),
later AS (SELECT * EXCLUDE (_loaded_at, _source_file) FROM raw_flights)
SELECT *, 0 AS sync_no FROM (FROM later INTERSECT ALL FROM earlier)
UNION ALL
SELECT *, 1 FROM (FROM later EXCEPT ALL FROM earlier)
