"""Structured Streaming jobs over landed order lines and feed files."""
