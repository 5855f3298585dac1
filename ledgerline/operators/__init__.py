"""DataFrame operators: dimensions, facts, quality checks, aggregates, reports and models."""
