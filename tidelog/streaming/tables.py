"""Streaming jobs that maintain latest-value tables."""

from pyspark.sql import DataFrame, SparkSession

from tidelog.jobs.change_logs import check_for_table, open_latest_value_table
from tidelog.state.clock import PartitionClock
from tidelog.state.latest import VersionedTable
from tidelog.streaming.runner import TriggerConfig, RunningJob, StreamJob


def start_latest_table(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Apply a stream of upserts and deletes to the latest-value table in `output/table`."""
    job = StreamJob(spark, output, progress, pace).claim("latest_table")
    clock = PartitionClock(spark, f"{job.state_path}/clock")
    table = open_latest_value_table(spark, output)

    def apply_updates(updates_df: DataFrame, batch: int) -> None:
        # The clock rejects a batch with earlier offsets, which would overwrite newer values.
        clock.advance(updates_df, batch)
        table.apply(updates_df, batch)

    return job.start(check_for_table(job.read(source)), apply_updates)


def start_sighting_table(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Store each device's sightings in `output/sightings`, from a log keyed by device ID.

    A device's latest sighting is the one with the highest timestamp across all partitions,
    regardless of arrival order.
    """
    job = StreamJob(spark, output, progress, pace).claim("sighting_table")
    return job.start(
        check_for_table(job.read(source)), sighting_table(spark, output).add
    )


def sighting_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/sightings")
