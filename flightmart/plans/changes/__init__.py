"""Change data capture (CDC) between two full loads, and incremental updates of downstream tables."""
