"""Structured Streaming jobs that keep warehouse tables up to date as files arrive.

Source data can arrive months late and must not be dropped, so no job uses a watermark. Results are
independent of arrival order, micro-batch boundaries and restarts.
"""
