WITH RECURSIVE
links AS (
    SELECT DISTINCT a.passenger_id AS here, b.passenger_id AS there
    FROM passengers a JOIN passengers b USING (first_name, last_name, gender, age, nationality)
    WHERE '' NOT IN (first_name, last_name, gender, nationality)
),
reach AS (
    SELECT passenger_id, passenger_id AS reached FROM passengers
    UNION
    SELECT passenger_id, there FROM reach JOIN links ON here = reached
)
SELECT passenger_id, min(reached) AS person_id, count(*) AS cluster_size FROM reach GROUP BY passenger_id
