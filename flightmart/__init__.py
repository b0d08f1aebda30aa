"""A layered flight-data warehouse on Spark: raw files, staging, star schema, security and audit."""

__version__ = "0.1.0"
