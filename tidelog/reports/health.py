"""Operational health reports for the logs."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.columns import TIME_ORDER_COLUMNS
from tidelog.functions.times import MINUTE_MS
from tidelog.operators.documents import find_unknown_fields
from tidelog.operators.running import RunningMax, with_running_aggregates
from tidelog.operators.validation import get_valid_records
from tidelog.sources.offsets import get_committed_positions, with_unread_flag
from tidelog.storage.scratch import stage

RETENTION_CHOICES_MINUTES = (1, 5, 60, 360, 1440)


def partition_health(validated_df: DataFrame) -> DataFrame:
    """Report record, valid event and out-of-order counts and the hottest key per partition."""
    records_df = stage(validated_df.select(*TIME_ORDER_COLUMNS, "record_key", "reason"))
    events_df = get_valid_records(records_df)

    lateness_ms = F.greatest("newest_ms", "event_ms") - F.col("event_ms")
    lateness_stats_df = (
        with_running_aggregates(
            events_df,
            ["log_partition"],
            ["log_offset"],
            newest_ms=RunningMax(F.col("event_ms")),
        )
        .groupBy("log_partition")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(lateness_ms > 0).alias("late_events"),
            F.max(lateness_ms).alias("max_lateness_ms"),
        )
    )
    top_keys_df = (
        events_df.groupBy("log_partition", "record_key")
        .count()
        .groupBy("log_partition")
        .agg(
            F.min_by("record_key", F.struct(-F.col("count"), "record_key")).alias(
                "top_key"
            ),
            F.max("count").alias("top_key_events"),
        )
    )
    return (
        records_df.groupBy("log_partition")
        .agg(F.count("*").alias("record_count"))
        .join(lateness_stats_df, "log_partition", "left")
        .join(top_keys_df, "log_partition", "left")
        .fillna(0, ["event_count", "late_events", "top_key_events"])
    )


def retention_tradeoff(
    history_df: DataFrame, choices_minutes: Sequence[int] = RETENTION_CHOICES_MINUTES
) -> DataFrame:
    """Report how many expired events and incorrect counts each retention period would cause."""
    window_age_ms = F.col("newest_window_start") - F.col("window_start")
    retention_metrics = []
    for retention_minutes in choices_minutes:
        is_expired = window_age_ms >= retention_minutes * MINUTE_MS
        retention_metrics.append(
            F.struct(
                F.lit(retention_minutes).alias("retention_minutes"),
                F.count_if(is_expired).alias("expired_events"),
                F.count_if(is_expired & (F.col("full_device_count") > 0)).alias(
                    "wrong_device_counts"
                ),
                F.count_if(is_expired & (F.col("full_block_count") > 0)).alias(
                    "wrong_block_counts"
                ),
            )
        )
    return history_df.agg(F.array(*retention_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def unknown_field_census(decoded_df: DataFrame) -> DataFrame:
    """Report the record count and time range of each unknown JSON field dropped by decoding."""
    return (
        find_unknown_fields(decoded_df)
        .groupBy("field_level", "field_name")
        .agg(
            F.count("*").alias("record_count"),
            F.min("event_ms").alias("first_ms"),
            F.max("event_ms").alias("last_ms"),
        )
    )


def restart_backlog(
    logs_by_name: Mapping[str, DataFrame], commits_df: DataFrame
) -> DataFrame:
    """Report the resume offset and consumer lag for each partition of the given logs."""
    lag_dfs = (
        _compute_consumer_lag(log_df, get_committed_positions(commits_df, name)).select(
            F.lit(name).alias("log_name"), "*"
        )
        for name, log_df in logs_by_name.items()
    )
    return reduce(DataFrame.unionByName, lag_dfs)


def _compute_consumer_lag(log_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    return (
        with_unread_flag(log_df, offsets_df)
        .groupBy("log_partition")
        .agg(
            (F.max("log_offset") + 1).alias("end_offset"),
            F.count_if("unread").alias("unread_records"),
            F.min(F.when(F.col("unread"), F.unix_millis("record_ts"))).alias(
                "oldest_unread_ms"
            ),
        )
        .join(
            offsets_df.withColumnRenamed("next_offset", "resume_offset"),
            "log_partition",
            "left",
        )
        .select(
            "log_partition",
            "resume_offset",
            "end_offset",
            "unread_records",
            "oldest_unread_ms",
        )
    )
