"""Batch jobs that build or maintain the tables at the given paths."""
