"""Table sinks and the multi-table jobs (bronze load, full refresh, incremental runs)."""
