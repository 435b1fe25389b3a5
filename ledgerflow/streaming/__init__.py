"""Structured Streaming jobs that keep the posting table and the marts current."""
