"""Layouts and forecasts learned from a table's data, version history and access patterns."""
