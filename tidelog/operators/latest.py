"""Compact changelogs and materialize them as latest-value tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.columns import TIME_ORDER_COLUMNS
from tidelog.operators.broadcasts import broadcast_if_small
from tidelog.operators.running import RunningLast, with_running_aggregates

PARTITION_KEY = ("log_partition", "record_key")


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_cols`. Hot keys are reduced before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_last")
    return df.groupBy(*keys).agg(latest).select(*keys, "_last.*").select(df.columns)


def get_latest_by_offset(records: DataFrame, key_col: str = "record_key") -> DataFrame:
    """Return the record with the highest offset per partition and key, regardless of event time."""
    return get_latest_by_key(records, [key_col, "log_partition"], ["log_offset"])


def materialize_changelog(updates: DataFrame) -> DataFrame:
    """Return the current table state: the latest update per partition and key, excluding deletes."""
    return get_latest_by_offset(updates).filter(~F.col("is_delete")).drop("is_delete")


def newest_entry_times(updates: DataFrame) -> DataFrame:
    """Return the maximum `seen_ms` across partitions for each `device_id` in the current table."""
    snapshot = materialize_changelog(
        updates.select(*TIME_ORDER_COLUMNS, "record_key", "is_delete")
    )
    return snapshot.groupBy(F.col("record_key").alias("device_id")).agg(
        F.max("event_ms").alias("seen_ms")
    )


def compact(updates: DataFrame, delete_retention_ms: int) -> DataFrame:
    """Keep the latest update per partition and key, dropping expired tombstones.

    A tombstone expires once it is `delete_retention_ms` behind its partition's max event time.
    """
    max_times = updates.groupBy("log_partition").agg(
        F.max("event_ms").alias("_newest_ms")
    )
    is_expired = F.col("_newest_ms") - F.col("event_ms") >= delete_retention_ms
    return (
        get_latest_by_offset(updates)
        .join(broadcast_if_small(max_times), "log_partition")
        .filter(~(F.col("is_delete") & is_expired))
        .select(updates.columns)
    )


def with_validity_interval(updates: DataFrame) -> DataFrame:
    """Add `valid_to_ms` and `ended_by` from the key's next update in event-time order, if any."""
    reverse_order = {
        f"_reversed_{name}": F.bitwise_not(name) for name in TIME_ORDER_COLUMNS
    }
    interval_end = F.struct(
        F.col("event_ms").alias("valid_to_ms"),
        F.when(F.col("is_delete"), "delete").otherwise("update").alias("ended_by"),
    )
    return with_running_aggregates(
        updates.withColumns(reverse_order),
        ["record_key"],
        list(reverse_order),
        _next=RunningLast(interval_end),
    ).select(*updates.columns, "_next.*")


def classify_merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots, returning every key with its row in `after` and its `merge_action`."""
    old_offset = F.col("_old_offset")
    new_offset = F.col("log_offset")
    action = (
        F.when(old_offset.isNull(), "insert")
        .when(new_offset.isNull(), "delete")
        .when(old_offset == new_offset, "keep")
        .otherwise("update")
    )
    prior_offsets = before.select(*PARTITION_KEY, new_offset.alias("_old_offset"))
    return after.join(prior_offsets, list(PARTITION_KEY), "full").select(
        *after.columns, action.alias("merge_action")
    )
