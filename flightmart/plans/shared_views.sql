-- Views that the statements in the sql folders share. Those with an origin column cover three raw
-- tables at once: the present one, the prior one, and the one that the landed comma files yield.
WITH
all_lines AS (
    SELECT 'csv' AS layout, ',' AS sep, * FROM csv_lines
    UNION ALL
    SELECT 'tsv', chr(9), * FROM tsv_lines
),
-- A piece is an optional quoted text and whatever follows it, up to the next separator.
line_pieces AS (
    SELECT *, [
        trim(piece, ' ')
        FOR piece IN regexp_extract_all(
            line_text || sep, '((?: *"(?:[^"]|"")*")?[^' || sep || ']*)' || sep, 1
        )
    ] AS pieces
    FROM all_lines
    WHERE line_no <> 1
),
data_lines AS (
    SELECT
        layout, source_file, line_no, line_text,
        [p FOR p IN pieces IF p LIKE '"%' AND NOT regexp_full_match(p, '"([^"]|"")*"')][1] AS fault,
        CASE
            WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN regexp_matches(fault, '^"([^"]|"")*"[^"]') THEN 'text_after_quote'
            WHEN fault IS NOT NULL THEN 'unclosed_quote'
        END AS reason,
        [
            CASE WHEN text NOT IN ('', 'NULL', 'null', 'N/A') THEN text END
            FOR text IN [CASE WHEN p LIKE '"%' THEN replace(p[2:-2], '""', '"') ELSE p END FOR p IN pieces]
        ] AS fields
    FROM line_pieces
),
sound_lines AS (
    SELECT
        *,
        CASE layout WHEN 'csv' THEN fields[:17] ELSE list_prepend(NULL, fields) END AS f,
        CASE WHEN regexp_full_match(f[6], ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')
            THEN TRY_CAST(TRY_CAST(f[6] AS DECIMAL(38, 0)) AS BIGINT) END AS age
    FROM data_lines
    WHERE reason IS NULL
),
landed_records AS (
    SELECT
        layout, f[1] AS row_no, f[2] AS passenger_id, f[3] AS first_name, f[4] AS last_name, f[5] AS gender,
        age, f[7] AS nationality, f[8] AS airport_name, f[9] AS airport_country_code, f[10] AS country_name,
        f[11] AS airport_continent, f[12] AS continents, f[13] AS departure_date, f[14] AS arrival_airport,
        f[15] AS pilot_name, f[16] AS flight_status, f[17] AS ticket_type, f[18] AS passenger_status,
        TIMESTAMP '2024-02-15' AS _loaded_at, source_file AS _source_file
    FROM sound_lines
),
all_cleaned AS NOT MATERIALIZED (
    SELECT
        origin, _loaded_at, _source_file, passenger_id,
        trim(first_name, ' ') AS first_name,
        trim(last_name, ' ') AS last_name,
        upper(trim(gender, ' ')) AS gender,
        age,
        trim(nationality, ' ') AS nationality,
        trim(arrival_airport, ' ') AS airport_code,
        trim(airport_name, ' ') AS airport_name,
        upper(trim(airport_country_code, ' ')) AS country_code,
        trim(country_name, ' ') AS country_name,
        upper(trim(airport_continent, ' ')) AS continent_code,
        trim(continents, ' ') AS continent_name,
        CASE WHEN regexp_full_match(departure_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            AND departure_date NOT LIKE '%0000'
            THEN try_strptime(departure_date, '%m/%d/%Y')::DATE END AS departure_date,
        trim(pilot_name, ' ') AS pilot_name,
        trim(flight_status, ' ') AS flight_status,
        trim(ticket_type, ' ') AS ticket_type,
        trim(passenger_status, ' ') AS passenger_status
    FROM (
        SELECT 'present' AS origin, * FROM raw_flights
        UNION ALL SELECT 'prior', * FROM raw_flights_prior
        UNION ALL SELECT 'landed', * EXCLUDE (layout) FROM landed_records WHERE layout = 'csv'
    )
),
all_passengers AS NOT MATERIALIZED (
    SELECT DISTINCT origin, passenger_id, first_name, last_name, gender, age, nationality
    FROM all_cleaned
    WHERE passenger_id IS NOT NULL
),
all_airports AS NOT MATERIALIZED (
    SELECT DISTINCT
        origin, airport_code, airport_name, country_code, country_name, continent_code, continent_name
    FROM all_cleaned
    WHERE airport_code IS NOT NULL
),
all_flights AS NOT MATERIALIZED (
    SELECT
        *,
        date_trunc('month', departure_date)::DATE AS flight_month,
        flight_status = 'On Time' AS is_on_time,
        flight_status = 'Delayed' AS is_delayed
    FROM all_cleaned
    WHERE passenger_id IS NOT NULL AND departure_date IS NOT NULL
),
all_facts AS NOT MATERIALIZED (
    SELECT
        p.*, a.* EXCLUDE (origin), f.departure_date, f.pilot_name, f.flight_status, f.ticket_type,
        f.is_on_time, f.is_delayed, f._source_file
    FROM all_flights f
    JOIN all_passengers p ON p.origin = f.origin AND p.passenger_id = f.passenger_id
    JOIN all_airports a ON a.origin = f.origin AND a.airport_code = f.airport_code
),
cleaned AS (SELECT * EXCLUDE (origin) FROM all_cleaned WHERE origin = 'present'),
passengers AS (SELECT * EXCLUDE (origin) FROM all_passengers WHERE origin = 'present'),
airports AS (SELECT * EXCLUDE (origin) FROM all_airports WHERE origin = 'present'),
flights AS (SELECT * EXCLUDE (origin) FROM all_flights WHERE origin = 'present'),
facts AS (SELECT * EXCLUDE (origin) FROM all_facts WHERE origin = 'present'),
arrivals AS (SELECT * FROM flights WHERE airport_code IS NOT NULL),
prior_arrivals AS (SELECT * FROM all_flights WHERE origin = 'prior' AND airport_code IS NOT NULL),
latest_passengers AS (
    SELECT passenger_id, first_name, last_name, gender, age, nationality
    FROM cleaned
    WHERE passenger_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY passenger_id ORDER BY _loaded_at DESC, first_name, last_name, gender, age, nationality
    )
),
moves AS (
    SELECT
        passenger_id,
        lag(airport_code) OVER in_time AS from_airport,
        airport_code AS to_airport,
        departure_date - lag(departure_date) OVER in_time AS gap_days
    FROM (SELECT DISTINCT passenger_id, departure_date, airport_code FROM arrivals)
    WINDOW in_time AS (PARTITION BY passenger_id ORDER BY departure_date, airport_code)
    QUALIFY from_airport <> to_airport
),
-- A null continent stands for all of them.
role_scopes (role_name, continent) AS (
    VALUES ('ROLE_JAPAN', 'ASIA'), ('ROLE_USA', 'NAM'), ('ACCOUNTADMIN', NULL), ('SYSADMIN', NULL)
),
protected_tables AS (
    SELECT upper(table_name) AS table_name
    FROM access_policies JOIN policy_bindings ON policy_name = constraint_name
    WHERE policy_database = 'FLIGHT_DB' AND table_name IS NOT NULL
),
logged_queries AS (SELECT DISTINCT * FROM query_history),
successful_queries AS (
    SELECT * FROM logged_queries WHERE database_name = 'FLIGHT_DB' AND execution_status = 'SUCCESS'
),
table_reads AS (SELECT * FROM successful_queries WHERE table_name IS NOT NULL)
