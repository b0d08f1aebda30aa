WITH ordered AS (
    SELECT passenger_key, max(coalesce(_valid_to, 'infinity'::TIMESTAMP)) OVER (
        PARTITION BY passenger_id ORDER BY _valid_from, passenger_key
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS latest_end
    FROM passenger_versions
    WHERE _valid_from < coalesce(_valid_to, 'infinity'::TIMESTAMP)
)
SELECT *
FROM (
    SELECT
        passenger_key,
        unnest([
            CASE WHEN _valid_from IS NULL THEN 'no_start' END,
            CASE WHEN _valid_to <= _valid_from THEN 'empty_interval' END,
            CASE WHEN coalesce(_is_current, false) = (_valid_to IS NOT NULL) THEN 'wrong_flag' END,
            CASE WHEN _is_current AND current_rows > 1 THEN 'several_current' END,
            CASE WHEN _valid_from < latest_end THEN 'overlap' WHEN _valid_from > latest_end THEN 'gap' END
        ]) AS issue,
        passenger_id
    FROM (
        SELECT *, count(*) FILTER (_is_current) OVER (PARTITION BY passenger_id) AS current_rows
        FROM passenger_versions
    )
    LEFT JOIN ordered USING (passenger_key)
)
WHERE issue IS NOT NULL
