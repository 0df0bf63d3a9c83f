"""Queries on log health."""
