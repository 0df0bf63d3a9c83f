"""Sessionization of device events by inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.functions.times import window_start
from tidelog.storage.scratch import stage


def sessionize(events_df: DataFrame, gap_ms: int) -> DataFrame:
    """Return `start_ms`, `end_ms`, `event_count` and `distinct_blocks` per device and session.

    A gap longer than `gap_ms` can't occur within a time bucket of that length, so events are
    pre-aggregated into buckets. The window then sorts only one row per bucket, even for hot devices.
    """
    time_bounds = (F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"))
    buckets_df = stage(
        events_df.withColumns(
            {"start_ms": F.col("event_ms"), "end_ms": F.col("event_ms")}
        )
        .groupBy("device_id", window_start(gap_ms).alias("period"), "record_key")
        .agg(*time_bounds, F.count("*").alias("event_count"))
    )
    device_window = Window.partitionBy("device_id").orderBy("period")
    is_new_session = F.col("start_ms") - F.lag("end_ms").over(device_window) > gap_ms
    sessions_df = (
        buckets_df.groupBy("device_id", "period")
        .agg(*time_bounds)
        .withColumn("after_gap", is_new_session)
        .select(
            "device_id",
            "period",
            F.count_if("after_gap").over(device_window).alias("session"),
        )
    )
    return (
        buckets_df.join(sessions_df, ["device_id", "period"])
        .groupBy("device_id", "session")
        .agg(
            *time_bounds,
            F.sum("event_count").alias("event_count"),
            F.count_distinct("record_key").alias("distinct_blocks"),
        )
        .drop("session")
    )
