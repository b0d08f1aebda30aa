SELECT *, fact_rows - matched_rows AS extra_facts
FROM (
    SELECT
        _source_file,
        count(*) AS raw_rows,
        count(*) - count(passenger_id) AS no_passenger,
        count(passenger_id) FILTER (departure_date IS NULL) AS bad_date,
        count(passenger_id) FILTER (departure_date IS NOT NULL AND airport_code IS NULL) AS no_airport,
        count(passenger_id) FILTER (departure_date IS NOT NULL AND airport_code IS NOT NULL) AS matched_rows,
        (SELECT count(*) FROM facts WHERE facts._source_file = cleaned._source_file) AS fact_rows
    FROM cleaned
    GROUP BY _source_file
)
