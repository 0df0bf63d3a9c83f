"""Queries on the text log and its word counts."""
