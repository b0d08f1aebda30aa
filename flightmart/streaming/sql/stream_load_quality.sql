SELECT
    _loaded_at::DATE AS load_date,
    count(*) AS total_rows,
    count(*) - count(passenger_id) AS null_passengers,
    count(*) - count(airport_code) AS null_codes,
    count(*) - count(departure_date) AS null_dates,
    count(*) FILTER (age < 0) AS negative_ages,
    count(*) FILTER (is_invalid) AS invalid_continents,
    count(*) FILTER (
        passenger_id IS NULL OR airport_code IS NULL OR departure_date IS NULL OR age < 0 OR is_invalid
    ) AS bad_rows,
    10 * bad_rows > total_rows AS alert
FROM (SELECT *, continent_code NOT IN ('ASIA', 'NAM', 'EU', 'AF', 'OC', 'SAM') AS is_invalid FROM cleaned)
GROUP BY 1
