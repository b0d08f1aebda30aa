SELECT role_name, airports.* FROM airports JOIN role_scopes ON continent IS NULL OR continent = continent_code
