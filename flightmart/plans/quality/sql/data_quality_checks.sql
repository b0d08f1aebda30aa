SELECT
    table_name,
    count(is_missing) AS total_rows,
    sum(is_missing::INT)::BIGINT AS null_codes,
    sum(is_invalid::INT)::BIGINT AS invalid_continents
FROM (VALUES ('dim_airports'), ('fact_flights')) AS checked (table_name)
LEFT JOIN (
    SELECT
        'dim_airports' AS table_name,
        airport_code IS NULL AS is_missing,
        (continent_code IN ('ASIA', 'NAM', 'EU', 'AF', 'OC', 'SAM')) IS FALSE AS is_invalid
    FROM airports
    UNION ALL
    SELECT 'fact_flights', departure_date IS NULL, false FROM facts
) USING (table_name)
GROUP BY table_name
