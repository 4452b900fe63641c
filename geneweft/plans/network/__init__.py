"""Protein networks, resolved to genes."""
