"""Data sources and sinks: topics, stored tables and scratch space."""
