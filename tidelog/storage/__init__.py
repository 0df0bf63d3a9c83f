"""Storage layer: output folders, batch logs, versioned tables and shared scratch space.

Every write is staged in a hidden folder and then renamed into place, so readers never see partial
writes. Like Spark's streaming checkpoints, this requires a file system with atomic renames.
"""
