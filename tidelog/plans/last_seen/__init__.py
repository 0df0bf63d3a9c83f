"""Queries that build and join last-seen tables."""
