"""Alerts for event bursts and device inactivity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.columns import POSITION_COLUMNS
from tidelog.functions.times import watermark_shift_ms

BURST_ALERT_SCHEMA = (
    "log_partition bigint, log_offset bigint, scope string, alert_key string, event_ms bigint, "
    "window_start bigint"
)
SILENCE_ALERT_SCHEMA = "device_id string, seen_ms bigint, alert_ms bigint"


def burst_alerts(history: DataFrame, device_limit: int, block_limit: int) -> DataFrame:
    """Return an alert for each event that brings a device or block to its per-window limit."""
    scopes = [
        F.struct(
            F.lit(scope).alias("scope"),
            F.col(key_column).alias("alert_key"),
            (F.col(prior_count_column) == limit - 1).alias("reached"),
        )
        for scope, key_column, prior_count_column, limit in (
            ("device", "device_id", "device_count", device_limit),
            ("block", "record_key", "block_count", block_limit),
        )
    ]
    return (
        history.filter(~F.col("expired"))
        .select(
            *POSITION_COLUMNS, F.inline(F.array(*scopes)), "event_ms", "window_start"
        )
        .filter("reached")
        .drop("reached")
    )


def silence_alerts(event_stream: DataFrame, silence_ms: int) -> DataFrame:
    """Return a stream with one alert each time a device is inactive for more than `silence_ms`.

    Inactivity is detected when a session window with that gap closes. Spark emits a session once
    the watermark reaches its end, so a 1 ms watermark delay requires a strictly later event.
    """
    event_time = F.timestamp_millis(F.col("event_ms") + watermark_shift_ms())
    alert_ms = F.unix_millis("session_window.end") - watermark_shift_ms()
    return (
        event_stream.select("device_id", event_time.alias("seen"))
        .withWatermark("seen", "1 millisecond")
        .groupBy("device_id", F.session_window("seen", f"{silence_ms} milliseconds"))
        .count()
        .select(
            "device_id",
            (alert_ms - silence_ms).alias("seen_ms"),
            alert_ms.alias("alert_ms"),
        )
    )
