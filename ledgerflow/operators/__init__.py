"""Reusable DataFrame operators: dedup, validation, interval lookups, runs and merges."""
