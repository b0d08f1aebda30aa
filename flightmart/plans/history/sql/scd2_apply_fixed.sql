WITH
staying AS (
    SELECT v.passenger_id, max(passenger_key) AS passenger_key
    FROM passenger_versions v JOIN latest_passengers u USING (passenger_id)
    WHERE _is_current
        AND (v.first_name, v.last_name, v.gender, v.age, v.nationality)
            IS NOT DISTINCT FROM (u.first_name, u.last_name, u.gender, u.age, u.nationality)
    GROUP BY v.passenger_id
),
judged AS (
    SELECT
        *,
        _is_current
            AND passenger_id IN (SELECT passenger_id FROM latest_passengers)
            AND passenger_key NOT IN (SELECT passenger_key FROM staying) AS closes
    FROM passenger_versions
)
SELECT
    passenger_id, first_name, last_name, gender, age, nationality, _valid_from,
    if(closes, TIMESTAMP '2024-02-15', _valid_to) AS _valid_to,
    if(closes, false, _is_current) AS _is_current
FROM judged
UNION ALL
SELECT *, TIMESTAMP '2024-02-15', NULL, true FROM latest_passengers ANTI JOIN staying USING (passenger_id)
