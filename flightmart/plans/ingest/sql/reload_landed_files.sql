SELECT * FROM raw_flights WHERE _source_file NOT IN (SELECT source_file FROM all_lines)
UNION ALL
SELECT * EXCLUDE (layout) FROM landed_records
