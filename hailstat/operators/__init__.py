"""Reusable DataFrame operators: dedup, joins, grouping, ranking, reshaping, resampling."""
