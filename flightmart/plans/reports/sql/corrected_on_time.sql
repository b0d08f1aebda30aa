WITH
latest AS (
    SELECT airport_code, is_on_time, is_delayed
    FROM arrivals
    QUALIFY 1 = row_number() OVER (
        PARTITION BY passenger_id, airport_code, departure_date ORDER BY _loaded_at DESC, flight_status
    )
),
golden AS (
    SELECT airport_code, airport_name, country_name
    FROM cleaned
    GROUP BY airport_code, airport_name, country_code, country_name, continent_code, continent_name
    QUALIFY 1 = row_number() OVER (
        PARTITION BY airport_code
        ORDER BY
            list_count([airport_name, country_code, country_name, continent_code, continent_name]) DESC,
            count(*) DESC,
            airport_name, country_code, country_name, continent_code, continent_name
    )
)
SELECT
    airport_name, country_name,
    count(*) AS total_flights,
    count(*) FILTER (is_on_time) AS on_time,
    count(*) FILTER (is_delayed) AS delayed,
    (2000 * on_time + total_flights) // (2 * total_flights) / 10 AS on_time_pct
FROM latest JOIN golden USING (airport_code)
GROUP BY airport_name, country_name
