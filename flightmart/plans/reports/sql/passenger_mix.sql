SELECT
    grouping(gender, age_band, ticket_type)::INT AS summed_over,
    gender, age_band, ticket_type,
    count(*) AS total_flights,
    count(DISTINCT passenger_id) AS passengers,
    count(*) FILTER (is_on_time) AS on_time
FROM (
    SELECT *, CASE
        WHEN age BETWEEN 0 AND 17 THEN '0-17'
        WHEN age BETWEEN 18 AND 39 THEN '18-39'
        WHEN age BETWEEN 40 AND 64 THEN '40-64'
        WHEN age BETWEEN 65 AND 120 THEN '65-120'
        ELSE 'unknown'
    END AS age_band
    FROM facts
)
GROUP BY CUBE (gender, age_band, ticket_type)
HAVING count(*) > 0
