SELECT query_id, user_name, role_name, table_name, start_time, rows_produced
FROM table_reads r
WHERE rows_produced > 0
    AND upper(r.table_name) IN (SELECT table_name FROM protected_tables)
    AND NOT EXISTS (
        SELECT 1
        FROM entitlements e
        WHERE upper(e.role_name) = upper(r.role_name) AND (e.all_rows OR e.continent_code IS NOT NULL)
    )
