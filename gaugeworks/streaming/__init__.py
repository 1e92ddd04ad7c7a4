"""Structured Streaming jobs. Each ``start_*`` function returns the queries it started."""
