"""Scoring, forecasting and clustering models."""
