SELECT *
FROM latest_passengers
JOIN (
    SELECT
        passenger_id, min(_loaded_at) AS first_seen_at, max(_loaded_at) AS last_seen_at, count(*) AS records
    FROM raw_flights
    GROUP BY passenger_id
) USING (passenger_id)
