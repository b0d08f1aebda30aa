SELECT
    continent_code, departure_date,
    (sum(count(*)) OVER (
        PARTITION BY continent_code ORDER BY departure_date RANGE INTERVAL 27 DAYS PRECEDING
    ))::BIGINT AS total_flights
FROM flights
GROUP BY continent_code, departure_date
