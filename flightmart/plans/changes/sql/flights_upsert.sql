WITH latest AS (
    SELECT
        origin, passenger_id, airport_code, departure_date,
        struct_pack(pilot_name, flight_status, ticket_type) AS flight
    FROM all_flights
    WHERE airport_code IS NOT NULL AND origin IN ('prior', 'present')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY origin, passenger_id, airport_code, departure_date
        ORDER BY _loaded_at DESC, pilot_name, flight_status, ticket_type
    )
)
SELECT
    passenger_id, airport_code, departure_date,
    unnest(coalesce(later.flight, earlier.flight)),
    CASE
        WHEN earlier.origin IS NULL THEN 'INSERTED'
        WHEN later.origin IS NULL THEN 'KEPT'
        WHEN later.flight IS DISTINCT FROM earlier.flight THEN 'UPDATED'
        ELSE 'UNCHANGED'
    END AS outcome
FROM (FROM latest WHERE origin = 'prior') earlier
FULL JOIN (FROM latest WHERE origin = 'present') later USING (passenger_id, airport_code, departure_date)
