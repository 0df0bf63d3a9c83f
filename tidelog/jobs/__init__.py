"""Batch jobs. Each reads `source` and writes named tables under the `output` directory."""
