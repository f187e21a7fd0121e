"""Reusable DataFrame operators: resolution, reshaping, joins, aggregates, windows."""
