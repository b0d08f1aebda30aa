-- One row of nulls is added, and left out of the counts, so that an empty table keeps its columns.
SELECT
    column_name,
    count(*) - 1 AS total_rows,
    count(*) - 1 - count(text) AS null_rows,
    count(DISTINCT text) AS distinct_values,
    count(*) FILTER (text LIKE ' %' OR text LIKE '% ') AS padded_rows,
    max(length(text)) AS max_length
FROM (
    SELECT COLUMNS(* EXCLUDE (_loaded_at, _source_file))::VARCHAR
    FROM (SELECT * FROM raw_flights UNION ALL BY NAME SELECT NULL AS row_no)
) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
