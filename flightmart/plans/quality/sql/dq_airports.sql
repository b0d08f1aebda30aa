SELECT
    count(*) AS total_rows,
    sum((airport_code IS NULL)::INT)::BIGINT AS null_codes,
    sum(((continent_code IN ('ASIA', 'NAM', 'EU', 'AF', 'OC', 'SAM')) IS FALSE)::INT)::BIGINT
        AS invalid_continents
FROM airports
