"""Input readers, output writers and intermediate storage."""
