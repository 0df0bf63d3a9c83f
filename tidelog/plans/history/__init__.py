"""Queries that enrich events with point-in-time history."""
