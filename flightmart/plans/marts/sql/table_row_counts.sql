SELECT
    unnest(['dim_passengers', 'dim_airports', 'fact_flights', 'raw_airline_flights']) AS table_name,
    unnest([
        (SELECT count(*) FROM passengers),
        (SELECT count(*) FROM airports),
        (SELECT count(*) FROM facts),
        (SELECT count(*) FROM raw_flights)
    ]) AS row_count
