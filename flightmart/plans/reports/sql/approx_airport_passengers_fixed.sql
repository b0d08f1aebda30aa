SELECT airport_code, count(*) AS total_flights FROM arrivals GROUP BY airport_code
