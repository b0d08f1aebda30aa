WITH
states AS (
    SELECT passenger_id, _loaded_at, struct_pack(first_name, last_name, gender, age, nationality) AS state
    FROM cleaned
    WHERE passenger_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY passenger_id, _loaded_at ORDER BY first_name, last_name, gender, age, nationality
    )
),
starts AS (
    SELECT *
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY passenger_id ORDER BY _loaded_at)
),
versions AS (
    SELECT *, row_number() OVER in_time AS position, lead(_loaded_at) OVER in_time AS _valid_to
    FROM starts
    WINDOW in_time AS (PARTITION BY passenger_id ORDER BY _loaded_at)
)
SELECT
    passenger_id, position::INT AS version_no, state.*,
    _loaded_at AS _valid_from, _valid_to, _valid_to IS NULL AS _is_current
FROM versions
