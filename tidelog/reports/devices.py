"""Activity reports for individual devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.columns import POSITION_COLUMNS, TIME_ORDER_COLUMNS
from tidelog.functions.times import HOUR_MS, MINUTE_MS
from tidelog.operators.latest import get_latest_by_key, newest_entry_times
from tidelog.operators.running import RunningLast, RunningSum, with_running_aggregates
from tidelog.operators.skew import skew_join
from tidelog.storage.scratch import stage


def silent_devices(events_df: DataFrame, inactivity_ms: int = 6 * HOUR_MS) -> DataFrame:
    """Return devices inactive for at least `inactivity_ms` as of the latest event time overall."""
    activity_df = events_df.select(
        "device_id", *TIME_ORDER_COLUMNS, "record_key", "device_action"
    )
    latest_df = stage(get_latest_by_key(activity_df, ["device_id"], TIME_ORDER_COLUMNS))
    max_event_ms = latest_df.agg(F.max("event_ms")).scalar()
    return latest_df.select(
        "device_id",
        F.col("event_ms").alias("seen_ms"),
        "record_key",
        "device_action",
        (max_event_ms - F.col("event_ms")).alias("silent_ms"),
    ).filter(F.col("silent_ms") >= inactivity_ms)


def detect_block_changes(events_df: DataFrame) -> DataFrame:
    """Return events whose block differs from the device's previous block in event-time order."""
    event_struct = F.struct("record_key", "event_ms", "log_partition")
    lagged_df = with_running_aggregates(
        events_df, ["device_id"], TIME_ORDER_COLUMNS, previous=RunningLast(event_struct)
    )
    return lagged_df.filter(F.col("previous.record_key") != F.col("record_key")).select(
        *POSITION_COLUMNS,
        "device_id",
        "event_ms",
        F.col("previous.record_key").alias("from_key"),
        F.col("record_key").alias("to_key"),
        (F.col("event_ms") - F.col("previous.event_ms")).alias("gap_ms"),
        (F.col("log_partition") != F.col("previous.log_partition")).alias(
            "changed_partition"
        ),
    )


def compute_clock_drift(
    events_df: DataFrame, tolerance_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute each device's clock drift from record time, using events with a payload timestamp.

    The median is exact (the lower median for even counts). It is computed from a cumulative
    histogram of drift values to avoid collecting all of a device's values in a single task.
    """
    drift, count = F.col("drift"), F.col("count")
    histogram_df = stage(
        events_df.filter(F.col("payload_ms") > 0)
        .groupBy("device_id", (F.col("payload_ms") - F.col("event_ms")).alias("drift"))
        .count()
    )
    device_stats_df = histogram_df.groupBy("device_id").agg(
        F.sum(count).alias("event_count"),
        F.min(drift).alias("min_drift_ms"),
        F.max(drift).alias("max_drift_ms"),
        F.sum(F.when(F.abs(drift) > tolerance_ms, count).otherwise(0)).alias(
            "far_events"
        ),
    )
    cumulative_df = stage(
        with_running_aggregates(
            histogram_df, ["device_id"], ["drift"], below=RunningSum(count)
        )
    )
    median_rank = F.shiftright(F.col("event_count") + 1, 1)
    return (
        skew_join(cumulative_df, device_stats_df, ["device_id"], ["drift"])
        .filter(
            (F.col("below") < median_rank) & (median_rank <= F.col("below") + count)
        )
        .select(
            "device_id",
            "event_count",
            "min_drift_ms",
            drift.alias("median_drift_ms"),
            "max_drift_ms",
            "far_events",
        )
    )


def reconcile_last_seen(events_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Classify each device's last-seen entry as 'current', 'stale', 'missing' or 'orphan'."""
    log_times_df = events_df.groupBy("device_id").agg(F.max("event_ms").alias("log_ms"))
    table_times_df = newest_entry_times(updates_df).withColumnRenamed(
        "seen_ms", "table_ms"
    )
    status = (
        F.when(F.col("table_ms").isNull(), "missing")
        .when(F.col("log_ms").isNull(), "orphan")
        .when(F.col("table_ms") < F.col("log_ms"), "stale")
        .otherwise("current")
    )
    return log_times_df.join(table_times_df, "device_id", "full").withColumn(
        "status", status
    )
