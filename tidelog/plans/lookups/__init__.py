"""Queries that serve the requests in the `lookup_requests` table."""
