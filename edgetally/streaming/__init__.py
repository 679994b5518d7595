"""Streaming jobs over newly arrived log files."""
