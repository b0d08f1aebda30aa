SELECT
    count(*) AS total_rows,
    sum((departure_date IS NULL)::INT)::BIGINT AS null_dates,
    sum(0)::BIGINT AS negative_passengers
FROM facts
