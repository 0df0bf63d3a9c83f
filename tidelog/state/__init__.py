"""Job state persisted between batches as tables on shared storage.

Streams and scheduled batch runs use the same classes. Each reads its tables as of the start of
the batch and writes them under the batch ID, so replaying a batch is idempotent.
"""
