SELECT
    layout, source_file,
    count(*) FILTER (line_no <> 1) AS data_lines,
    count(*) FILTER (line_no <> 1 AND fields IS NULL) AS rejected,
    count(fields) AS loaded,
    count(*) FILTER (len(fields) < 17) AS short_rows,
    count(*) FILTER (len(fields) > 17) AS long_rows,
    count(*) FILTER (f[6] IS NOT NULL AND age IS NULL) AS bad_ages
FROM all_lines LEFT JOIN sound_lines USING (layout, source_file, line_no)
GROUP BY layout, source_file
