"""Reusable DataFrame -> DataFrame operators: change application, joins, quality checks."""
