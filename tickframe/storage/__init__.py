"""Sinks: the warehouse and its tables, file exports and SQL databases."""
