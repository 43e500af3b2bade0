"""Structured Streaming jobs over arriving run records and workflow files."""
