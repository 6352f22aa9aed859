"""Structured Streaming jobs over log files and quotes as they land."""
