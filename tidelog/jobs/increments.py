"""Incremental runs that process the records appended to a log since the previous run."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tidelog.execution import BatchHandler
from tidelog.jobs.quarantine import BatchIngestor
from tidelog.sources import offsets
from tidelog.storage.tables import SnapshotTable


def run_increment(
    log_df: DataFrame,
    output: str,
    validate: Callable[[DataFrame], DataFrame],
    step: BatchHandler,
    until: DataFrame | None = None,
) -> list[int]:
    """Run `step` on the unread records, optionally bounded by the read positions in `until`.

    A run's end offsets are checkpointed in `output/offsets` before processing starts. A failed run
    is therefore retried on exactly the same records, even if the log has grown, and any newer
    records follow in a separate batch. Returns the ids of the processed batches.
    """
    spark = log_df.sparkSession
    checkpoint = SnapshotTable(spark, f"{output}/offsets", offsets.POSITIONS_SCHEMA)
    ingestor = BatchIngestor(spark, output)
    batch_id = ingestor.next_batch()
    unread_df = offsets.filter_from_positions(log_df, checkpoint.read(before=batch_id))

    is_retry = checkpoint.folders.has(batch_id)
    if not is_retry:
        batch_df = (
            unread_df
            if until is None
            else offsets.filter_before_positions(unread_df, until)
        )
        if batch_df.isEmpty():
            return []
        end_positions_df = checkpoint.read().unionByName(
            offsets.get_end_positions(batch_df)
        )
        checkpoint.replace(offsets.get_max_positions(end_positions_df), batch_id)

    ingestor.process(
        validate(offsets.filter_before_positions(unread_df, checkpoint.read())),
        batch_id,
        step,
    )
    return (
        [batch_id, *run_increment(log_df, output, validate, step, until)]
        if is_retry
        else [batch_id]
    )
