SELECT
    airport_code,
    (SELECT count(*) FROM moves WHERE to_airport = airport_code) AS moves_in,
    (SELECT count(*) FROM moves WHERE from_airport = airport_code) AS moves_out
FROM (SELECT DISTINCT airport_code FROM arrivals)
