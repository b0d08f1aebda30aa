"""Transformations from the raw layer through staging to the star schema."""
