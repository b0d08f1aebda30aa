SELECT *, TIMESTAMP '2024-02-15' AS _valid_from, NULL::TIMESTAMP AS _valid_to, true AS _is_current
FROM passengers
