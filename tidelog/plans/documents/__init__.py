"""Per-record queries on the documents in the device log."""
