SELECT
    'passenger' AS dimension,
    passenger_id AS natural_key,
    count(*) AS versions,
    (SELECT count(*) FROM flights f WHERE f.passenger_id = p.passenger_id) AS flights
FROM passengers p
GROUP BY passenger_id
HAVING count(*) > 1
UNION ALL
SELECT
    'airport', airport_code, count(*), (SELECT count(*) FROM flights f WHERE f.airport_code = a.airport_code)
FROM airports a
GROUP BY airport_code
HAVING count(*) > 1
