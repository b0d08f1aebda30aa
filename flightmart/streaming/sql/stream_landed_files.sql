SELECT * EXCLUDE (layout, passenger_status, _loaded_at) FROM landed_records WHERE layout = 'csv'
