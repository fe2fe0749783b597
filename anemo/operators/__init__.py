"""Keyed DataFrame operators: resolution, row-ordered sequences, as-of joins, aggregates, spines."""
