"""Historical data: SCD Type 2 passenger versions and mart snapshots."""
