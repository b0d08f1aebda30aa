"""Load logging, and analysis of the load and query logs."""
