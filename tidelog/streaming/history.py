"""History enrichment on a stream of device events, and the jobs that build on it."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.execution import BatchHandler, cached, run_concurrently
from tidelog.functions.times import MINUTE_MS
from tidelog.jobs.history import ENRICHED_SCHEMA, check_for_enrichment
from tidelog.operators.alerts import BURST_ALERT_SCHEMA, burst_alerts
from tidelog.operators.documents import encode_documents
from tidelog.operators.exports import LINES_SCHEMA, encode_event_lines
from tidelog.operators.history import (
    ENRICHMENT_INPUT_COLUMNS,
    HISTORY_FIELDS,
    CounterWindows,
    as_enriched_documents,
)
from tidelog.operators.latest import get_latest_by_offset
from tidelog.operators.validation import find_stop_offsets
from tidelog.sources.logs import LOG_SCHEMA
from tidelog.sources.offsets import (
    POSITIONS_SCHEMA,
    filter_before_positions,
    filter_from_positions,
)
from tidelog.state.history import HistoryState
from tidelog.storage.batches import BatchLog
from tidelog.storage.tables import KeyedTable
from tidelog.streaming.runner import TriggerConfig, RunningJob, StreamJob, state_path


class BadRecordError(ValueError):
    """Raised when strict enrichment encounters a record that is not a valid event."""


def start_enrichment(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    window_ms: int = MINUTE_MS,
    retention_ms: int | None = None,
    strict: bool = False,
    labels: Mapping[str, str] | None = None,
    text: bool = False,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Enrich each event with its history and lineage, and append it as JSON to `output/log`.

    Static `labels` are added after the lineage in each event's metadata. With `text`, each event is
    also appended to `output/lines` in human-readable form.

    With `strict`, a batch containing an invalid record publishes only the records before the first
    invalid one in each partition, saves the stop offsets to `output/stops`, and fails the job. When
    restarted without `strict`, the job quarantines invalid records and resumes from those offsets.
    """
    windows = CounterWindows(window_ms, retention_ms)
    job = StreamJob(spark, output, progress, pace).claim(
        "enrichment", **windows.settings()
    )
    log = enriched_log(spark, output)
    text_log = event_lines(spark, output)
    # Create the folder up front so downstream streams can start before the first batch is written.
    log.folders.root.create()
    stop_log = BatchLog(spark, f"{output}/stops", f"{POSITIONS_SCHEMA}, reason string")

    def append_documents(documents: DataFrame, output_batch: int) -> None:
        if not text:
            log.append(encode_documents(documents), output_batch)
            return
        with cached(documents):
            run_concurrently(
                spark,
                lambda: log.append(encode_documents(documents), output_batch),
                lambda: text_log.append(encode_event_lines(documents), output_batch),
            )

    def publish(enriched_df: DataFrame, batch: int) -> None:
        documents = as_enriched_documents(enriched_df, labels)
        # A batch stopped in strict mode is split at its stop offsets into two output batches.
        output_batch = batch + len(stop_log.folders.numbers(before=batch + 1))
        if stop_log.folders.has(batch):
            stop_offsets = stop_log.read([batch])
            append_documents(
                filter_before_positions(documents, stop_offsets), output_batch - 1
            )
            if strict:
                raise _bad_record_error(stop_offsets)
            documents = filter_from_positions(documents, stop_offsets)
        append_documents(documents, output_batch)

    def save_stop_offsets(validated_df: DataFrame, batch: int) -> None:
        stop_log.append(find_stop_offsets(validated_df), batch)

    handler = _make_enrichment_step(job, windows, publish)
    return job.start(
        check_for_enrichment(job.read(source)),
        handler,
        save_stop_offsets if strict else None,
    )


def enriched_log(spark: SparkSession, output: str) -> BatchLog:
    """Return the JSON log written by the enrichment or fan-out job."""
    return BatchLog(spark, f"{output}/log", LOG_SCHEMA)


def event_lines(spark: SparkSession, output: str) -> BatchLog:
    """Return the enrichment job's text log. Line breaks within values are not escaped."""
    return BatchLog(spark, f"{output}/lines", LINES_SCHEMA, "text")


def open_counters(spark: SparkSession, progress: str) -> DataFrame:
    """Return the open device and block counters as of a job's last completed batch."""
    return HistoryState(spark, state_path(progress)).snapshot().counters


def start_fan_out(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    window_ms: int = MINUTE_MS,
    retention_ms: int | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Enrich events once and write to both `output/log` and the `output/last_seen` table."""
    windows = CounterWindows(window_ms, retention_ms)
    job = StreamJob(spark, output, progress, pace).claim(
        "fan_out", **windows.settings()
    )
    log = enriched_log(spark, output)
    table = last_event_table(spark, output)

    def publish(enriched_df: DataFrame, batch: int) -> None:
        # Build the lineage after caching, since it is larger than the rest of the document.
        with cached(
            enriched_df.select(*ENRICHMENT_INPUT_COLUMNS, *HISTORY_FIELDS)
        ) as events:
            latest_events = get_latest_by_offset(events, "device_id")
            run_concurrently(
                spark,
                lambda: log.append(
                    encode_documents(as_enriched_documents(events)), batch
                ),
                lambda: table.upsert(as_enriched_documents(latest_events), batch),
            )

    return job.start(
        check_for_enrichment(job.read(source)),
        _make_enrichment_step(job, windows, publish),
    )


def last_event_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the fan-out job's table of the latest enriched event per device and partition."""
    return KeyedTable(
        spark, f"{output}/last_seen", ENRICHED_SCHEMA, ["device_id", "log_partition"]
    )


def start_burst_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    device_limit: int = 10,
    block_limit: int = 20,
    window_ms: int = MINUTE_MS,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Append to `output/alerts` when a device or block reaches its event limit within a window."""
    windows = CounterWindows(window_ms)
    job = StreamJob(spark, output, progress, pace).claim(
        "burst_alerts", **windows.settings()
    )
    alert_log = burst_alert_log(spark, output)

    def publish(enriched_df: DataFrame, batch: int) -> None:
        alert_log.append(burst_alerts(enriched_df, device_limit, block_limit), batch)

    return job.start(
        check_for_enrichment(job.read(source)),
        _make_enrichment_step(job, windows, publish),
    )


def burst_alert_log(spark: SparkSession, output: str) -> BatchLog:
    """Return the log of burst alerts emitted so far."""
    return BatchLog(spark, f"{output}/alerts", BURST_ALERT_SCHEMA)


def _make_enrichment_step(
    job: StreamJob, windows: CounterWindows, publish: BatchHandler
) -> BatchHandler:
    """Build a batch handler that enriches events with history and passes them to `publish`."""
    return partial(
        HistoryState(job.spark, job.state_path, windows).enrich, publish=publish
    )


def _bad_record_error(stop_offsets: DataFrame) -> BadRecordError:
    stop = (
        stop_offsets.filter(F.col("reason").isNotNull())
        .orderBy("log_partition")
        .first()
    )
    return BadRecordError(
        f"{stop.reason} at partition {stop.log_partition}, offset {stop.next_offset}"
    )
