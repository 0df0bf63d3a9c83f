"""Queries on blocks, the groups of devices that share a record key."""
