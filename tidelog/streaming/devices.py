"""Windowed counts and silence alerts over a stream of raw device events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidelog.functions.times import HOUR_MS, MINUTE_MS
from tidelog.operators.alerts import SILENCE_ALERT_SCHEMA, silence_alerts
from tidelog.operators.counts import count_windows
from tidelog.operators.validation import validate_events, prune_columns
from tidelog.state.counts import WindowCountTable
from tidelog.storage.batches import BatchLog
from tidelog.streaming.runner import TriggerConfig, RunningJob, StreamJob

BLOCK_KEYS = ("record_key",)
DEVICE_ACTION_KEYS = ("device_id", "device_action")


def start_event_counts(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    keys: Sequence[str] = BLOCK_KEYS,
    window_ms: int = MINUTE_MS,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Count events by `keys` and window into `output/counts`, including all late events.

    Supported keys are `record_key`, `device_id` and `device_action`.
    """
    job = StreamJob(spark, output, progress, pace)
    job.claim(f"event_counts by {', '.join(keys)}", window_ms=window_ms)
    table = event_count_table(spark, output, keys)

    def update_counts(events: DataFrame, batch: int) -> None:
        table.add(count_windows(events, keys, window_ms), batch)

    return job.start(
        prune_columns(validate_events(job.read(source)), *keys), update_counts
    )


def event_count_table(
    spark: SparkSession, output: str, keys: Sequence[str]
) -> WindowCountTable:
    """Return the table maintained by `start_event_counts` for the given keys."""
    return WindowCountTable(
        spark, f"{output}/counts", ", ".join(f"{key} string" for key in keys)
    )


def start_silence_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    silence_ms: int = 6 * HOUR_MS,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Append an alert to `output/alerts` whenever a device has been inactive for `silence_ms`.

    Inactivity is measured against the latest event time across all devices. Batches should arrive
    in event-time order, because a late event does not retract an alert already emitted.
    """
    job = StreamJob(spark, output, progress, pace).claim(
        "silence_alerts", silence_ms=silence_ms
    )
    return job.start_relayed(
        prune_columns(validate_events(job.read(source)), "device_id"),
        "device_id string, event_ms bigint",
        lambda events: silence_alerts(events, silence_ms),
        silence_alert_log(spark, output),
    )


def silence_alert_log(spark: SparkSession, output: str) -> BatchLog:
    """Return the log of silence alerts emitted so far."""
    return BatchLog(spark, f"{output}/alerts", SILENCE_ALERT_SCHEMA)
