"""Reports on on-time performance, traffic and passengers."""
