"""Data sources and sinks: landing files, Parquet inputs, warehouse tables and scratch storage."""
