"""Reusable DataFrame operators: cleaning, keys, joins, aggregates, integrity."""
