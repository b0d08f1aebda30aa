SELECT policy_name, policy_schema, signature, table_name, column_names
FROM access_policies JOIN policy_bindings ON constraint_name = policy_name AND policy_database = 'FLIGHT_DB'
