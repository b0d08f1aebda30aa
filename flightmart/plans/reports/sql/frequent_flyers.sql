SELECT
    continent_code,
    (row_number() OVER (PARTITION BY continent_code ORDER BY count(*) DESC, passenger_id))::INT AS place,
    passenger_id,
    count(*) AS trips,
    count(DISTINCT airport_code) AS airports,
    min(departure_date) AS first_date,
    max(departure_date) AS last_date
FROM (SELECT DISTINCT continent_code, passenger_id, airport_code, departure_date FROM arrivals)
GROUP BY continent_code, passenger_id
QUALIFY place <= 10
