"""Queries on the behaviour of individual devices."""
