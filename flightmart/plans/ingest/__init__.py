"""Ingest text files from the landing directory into the raw layer."""
