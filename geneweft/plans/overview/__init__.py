"""Consistency checks and summaries across multiple dumps."""
