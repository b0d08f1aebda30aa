SELECT
    passenger_id,
    count(*) AS flights,
    count(DISTINCT airport_code) AS airports,
    count(*) FILTER (ticket_type IN ('Business', 'First')) / count(*) AS premium_share
FROM arrivals
GROUP BY passenger_id
