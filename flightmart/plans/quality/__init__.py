"""Data quality checks for invalid data and for rows dropped or duplicated during loads."""
