"""Readers for logs, read positions and lookup requests, with explicit schemas."""
