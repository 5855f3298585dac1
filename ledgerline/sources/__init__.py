"""Readers for the raw sources: Parquet tables, CSV lines, JSON feed files and workbooks."""
