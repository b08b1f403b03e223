"""Structured Streaming jobs, and the query group that starts and supervises them."""
