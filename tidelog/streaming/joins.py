"""Streaming joins of device events to window counts and last-seen tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.execution import cached, run_concurrently
from tidelog.functions.times import MINUTE_MS
from tidelog.operators import joins
from tidelog.operators.documents import (
    DOCUMENT_COLUMNS,
    DOCUMENT_SCHEMA,
    decode_published,
    document_bytes,
)
from tidelog.operators.lateness import resolve_grace_ms
from tidelog.operators.stamping import (
    update_history_fields,
    payload_last_seen,
    rekey_by_device,
)
from tidelog.operators.validation import (
    validate_events,
    validate_updates,
    prune_columns,
)
from tidelog.sources.logs import ENVELOPE_SCHEMA, LOG_SCHEMA
from tidelog.state.clock import PartitionClock
from tidelog.state.counts import OpenWindowCounts
from tidelog.state.latest import UPDATE_COLUMNS, LastSeenSnapshot, VersionedTable
from tidelog.storage.batches import BatchLog
from tidelog.streaming.runner import TriggerConfig, RunningJob, StreamJob
from tidelog.streaming.tables import sighting_table, start_sighting_table


def start_window_count_join(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    window_ms: int = MINUTE_MS,
    grace_ms: int | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Label each event with its block's running window count and append it to `output/log`.

    Events that arrive after their window's grace period have no count to join to and are dropped.
    Counts for closed windows are evicted from state.
    """
    job = StreamJob(spark, output, progress, pace)
    grace_ms = resolve_grace_ms(window_ms, grace_ms)
    job.claim("window_count_join", window_ms=window_ms, grace_ms=grace_ms)
    clock = PartitionClock(spark, f"{job.state_path}/clock")
    table = OpenWindowCounts(
        spark, f"{job.state_path}/counts", clock, window_ms + grace_ms
    )
    log = counted_log(spark, output)

    def join_batch(events: DataFrame, batch: int) -> None:
        on_time_events = clock.admit(events, batch, window_ms, grace_ms)
        updated_counts = table.add(on_time_events.groupBy(table.keys).count(), batch)
        previous_counts = updated_counts.withColumnRenamed(
            "previous_count", "value"
        ).filter(F.col("value") > 0)
        joined_df = joins.join_running_window_count(on_time_events, previous_counts)
        log.append(joined_df.withColumn("record_value", document_bytes()), batch)

    return job.start(
        prune_columns(validate_events(job.read(source)), *DOCUMENT_COLUMNS), join_batch
    )


def counted_log(spark: SparkSession, output: str) -> BatchLog:
    """Return the JSON log written by the window-count join."""
    return BatchLog(spark, f"{output}/log", LOG_SCHEMA)


def start_snapshot_join(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    snapshot: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Left-join events to a stored last-seen snapshot, and append them to `output/joined`."""
    job = StreamJob(spark, output, progress, pace).claim("snapshot_join")
    table = snapshot_joined_table(spark, output)
    last_seen = LastSeenSnapshot(spark, snapshot, f"{job.state_path}/snapshots")

    def join_batch(events: DataFrame, batch: int) -> None:
        table.append(joins.join_last_seen(events, last_seen.read_for(events)), batch)

    return job.start(
        prune_columns(validate_events(job.read(source)), *DOCUMENT_COLUMNS), join_batch
    )


def snapshot_joined_table(spark: SparkSession, output: str) -> BatchLog:
    """Return the output table of the snapshot join."""
    join_fields = "event_ms bigint, matched boolean, last_seen_ms bigint"
    return BatchLog(
        spark,
        f"{output}/joined",
        f"{ENVELOPE_SCHEMA}, {DOCUMENT_SCHEMA}, {join_fields}",
    )


def start_last_seen_join(
    spark: SparkSession,
    source: str,
    table_source: str,
    output: str,
    progress: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Left-join events to a versioned last-seen table as of event time; append to `output/log`.

    `table_source` is the table's changelog. Each event is joined against the changes received by
    the end of its batch. Versions never expire, so an event matches the version valid at its event
    time regardless of how late it arrives or how far ahead the changelog is.
    """
    job = StreamJob(spark, output, progress, pace).claim("last_seen_join")
    table = VersionedTable(spark, f"{job.state_path}/last_seen")
    log = _joined_log(spark, output)

    def join_batch(records: DataFrame, batch: int) -> None:
        events = records.filter(F.col("is_delete").isNull()).drop("is_delete")
        updates = records.filter(F.col("is_delete").isNotNull()).select(*UPDATE_COLUMNS)
        stored_versions = table.versions_for(_select_device_keys(events), before=batch)
        run_concurrently(
            spark,
            lambda: _publish_joined(
                events, stored_versions.unionByName(updates), log, batch
            ),
            lambda: table.add(updates, batch),
        )

    combined_stream = prune_columns(
        validate_events(job.read(source)), *DOCUMENT_COLUMNS
    ).unionByName(
        prune_columns(validate_updates(job.read(table_source)), "is_delete"),
        allowMissingColumns=True,
    )
    return job.start(combined_stream, join_batch)


def start_feedback_join(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Left-join events to a last-seen table that a second stream builds from `output/log`.

    To avoid a race between the streams, each batch blocks until the second stream has consumed its
    output, and events are also joined against others in the same batch. Each event gets the time of
    its device's latest strictly earlier event, among those received by the end of its batch.
    """
    job = StreamJob(spark, output, progress, pace).claim("feedback_join")
    log = _joined_log(spark, output)
    feedback_path = f"{output}/feedback"
    table = sighting_table(spark, feedback_path)

    def join_batch(events: DataFrame, batch: int) -> None:
        batch_updates = (
            rekey_by_device(events)
            .withColumn("is_delete", F.lit(False))
            .select(*UPDATE_COLUMNS)
        )
        stored_versions = table.versions_for(_select_device_keys(events))
        _publish_joined(events, stored_versions.unionByName(batch_updates), log, batch)
        start_sighting_table(
            spark, f"{output}/log", feedback_path, f"{progress}/feedback"
        ).wait()

    return job.start(
        prune_columns(validate_events(job.read(source)), *DOCUMENT_COLUMNS), join_batch
    )


def joined_events(spark: SparkSession, output: str) -> DataFrame:
    """Read and decode the last-seen or feedback join's log, with `matched` and `last_seen_ms`."""
    documents = decode_published(_joined_log(spark, output).read())
    return documents.withColumn("last_seen_ms", payload_last_seen())


def _joined_log(spark: SparkSession, output: str) -> BatchLog:
    return BatchLog(spark, f"{output}/log", f"{LOG_SCHEMA}, matched boolean")


def _select_device_keys(events: DataFrame) -> DataFrame:
    return events.select(F.col("device_id").alias("record_key"), "event_ms")


def _publish_joined(
    events: DataFrame, updates: DataFrame, log: BatchLog, batch: int
) -> None:
    """As-of join events to `updates` and append them to `log` as JSON keyed by device id.

    Unmatched events keep their original history.
    """
    with cached(updates, fill=False):
        joined_df = rekey_by_device(joins.join_last_seen_asof(events, updates))
        updated_history = update_history_fields(last_seen_ms=F.col("last_seen_ms"))
        history = F.when(F.col("matched"), updated_history).otherwise(F.col("history"))
        records = joined_df.withColumn("history", history).withColumn(
            "record_value", document_bytes()
        )
        log.append(records, batch)
