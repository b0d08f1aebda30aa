SELECT * EXCLUDE (layout) FROM landed_records WHERE layout = 'csv'
