"""Relational operators over DataFrames: merges, joins, history and checks."""
