"""Streaming jobs.

Each `start_` function reads the log at `source`, writes under `output`, and checkpoints its offsets
and state under `progress`. When restarted with the same paths, a job resumes without losing or
duplicating rows. Invalid records are written to `output/quarantine`.
"""
