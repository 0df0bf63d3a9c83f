"""Activity reports for blocks (groups of devices that share a record key)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.functions.times import HOUR_MS, MINUTE_MS, window_start
from tidelog.operators.components import find_connected_components
from tidelog.operators.counts import aggregate_windows, count_windows
from tidelog.operators.running import RunningLast, with_running_aggregates
from tidelog.operators.skew import skew_join
from tidelog.storage.scratch import stage

_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}

# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def summarize_hourly_activity(events_df: DataFrame) -> DataFrame:
    """Count events, active devices, new devices and peak events per minute by block and hour."""
    group_keys = ["record_key", "hour_start"]
    minute_counts_df = stage(
        count_windows(events_df, ["record_key", "device_id"])
    ).withColumn("hour_start", window_start(HOUR_MS, "window_start"))
    event_stats_df = (
        minute_counts_df.groupBy(*group_keys, "window_start")
        .agg(F.sum("count").alias("count"))
        .groupBy(group_keys)
        .agg(
            F.sum("count").alias("event_count"),
            F.max("count").alias("peak_minute_events"),
        )
    )
    first_hour = F.min("hour_start").over(Window.partitionBy("device_id", "record_key"))
    device_stats_df = (
        minute_counts_df.select(*group_keys, "device_id")
        .distinct()
        .withColumn("is_new", F.col("hour_start") == first_hour)
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("active_devices"),
            F.count_if("is_new").alias("new_devices"),
        )
    )
    return event_stats_df.join(device_stats_df, group_keys).select(
        *group_keys,
        "event_count",
        "active_devices",
        "new_devices",
        "peak_minute_events",
    )


def previous_hour_events() -> Column:
    """Sum a block's per-minute `event_count` over the 60 minutes preceding the current row."""
    trailing_window = (
        Window.partitionBy("record_key")
        .orderBy("window_start")
        .rangeBetween(-HOUR_MS, -1)
    )
    return F.coalesce(F.sum("event_count").over(trailing_window), F.lit(0))


def detect_spikes(
    events_df: DataFrame, factor: int = 10, min_events: int = 10
) -> DataFrame:
    """Find minutes where a block's count is at least `factor` times its trailing-hour average."""
    minute_counts_df = aggregate_windows(
        events_df,
        ["record_key"],
        MINUTE_MS,
        F.count("*").alias("event_count"),
        F.count_distinct("device_id").alias("active_devices"),
    ).withColumn("previous_hour_events", previous_hour_events())
    hourly_rate = F.col("event_count") * (HOUR_MS // MINUTE_MS)
    return minute_counts_df.filter(
        (F.col("event_count") >= min_events)
        & (hourly_rate >= F.col("previous_hour_events") * factor)
    ).select(
        "record_key",
        "window_start",
        "event_count",
        "previous_hour_events",
        "active_devices",
    )


def estimate_gap_quantiles(events_df: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of the time between a device's consecutive events, per block."""
    lagged_df = with_running_aggregates(
        events_df,
        ["device_id", "log_partition"],
        ["log_offset"],
        previous=RunningLast(F.col("event_ms")),
    )
    gap_ms = F.col("event_ms") - F.col("previous")
    quantiles = F.percentile_approx(
        gap_ms, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        lagged_df.filter(gap_ms.isNotNull())
        .groupBy("record_key")
        .agg(
            F.count("*").alias("gap_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_linked_block_groups(events_df: DataFrame) -> DataFrame:
    """Find the connected components of blocks linked by shared devices.

    Each device links its blocks only to its smallest block key, which connects them all without
    generating pairwise edges.
    """
    device_blocks_df = stage(events_df.select("device_id", "record_key").distinct())
    device_blocks_df = device_blocks_df.withColumn(
        "block_hash", F.xxhash64("record_key")
    )
    min_keys_df = device_blocks_df.groupBy("device_id").agg(
        F.min("record_key").alias("first_key")
    )
    edges_df = stage(
        skew_join(device_blocks_df, min_keys_df, ["device_id"], ["block_hash"])
        .groupBy("record_key", "first_key")
        .count()
    )
    # Attribute each device to its smallest block key to avoid double counting.
    device_count = F.when(
        F.col("record_key") == F.col("first_key"), F.col("count")
    ).otherwise(0)
    components_df = find_connected_components(edges_df, "record_key", "first_key")
    blocks_df = stage(
        edges_df.groupBy("record_key")
        .agg(F.sum(device_count).alias("devices"))
        .join(components_df, F.col("record_key") == F.col("node"), "left")
        .select(
            "record_key", "devices", F.coalesce("root", "record_key").alias("group_key")
        )
    ).withColumn("block_hash", F.xxhash64("record_key"))
    group_stats_df = blocks_df.groupBy("group_key").agg(
        F.count("*").alias("group_blocks"), F.sum("devices").alias("group_devices")
    )
    return skew_join(blocks_df, group_stats_df, ["group_key"], ["block_hash"]).select(
        "record_key", "group_key", "group_blocks", "group_devices"
    )
