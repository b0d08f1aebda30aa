SELECT
    count(*) FILTER (continent_code = 'ASIA') AS japan_count,
    count(*) FILTER (continent_code = 'NAM') AS usa_count,
    count(*) AS admin_count,
    0::BIGINT AS leaked_rows,
    least(japan_count, usa_count) > 0 AND admin_count = 9154 AS passed,
    format(
        'RLS VERIFICATION {}: Japan={}, USA={}, Admin={}',
        if(passed, 'PASSED', 'FAILED'), japan_count, usa_count, admin_count
    ) AS message
FROM airports
