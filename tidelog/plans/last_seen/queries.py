"""Queries that materialize tables from `last_seen_log` and `device_log` and join events to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.columns import POSITION_COLUMNS
from tidelog.jobs import change_logs as jobs
from tidelog.operators.joins import join_last_seen_asof
from tidelog.operators.latest import PARTITION_KEY, get_latest_by_offset
from tidelog.operators.validation import validate_updates
from tidelog.plans.dataset import Dataset, get_table_path
from tidelog.reports.devices import reconcile_last_seen
from tidelog.storage.scratch import create_scratch_folder
from tidelog.streaming import joins
from tidelog.streaming.replay import Replay
from tidelog.streaming.tables import start_latest_table

_ENTRY_COLUMNS = (*PARTITION_KEY, "log_offset", "seen_ms")
_VALUE_COLUMNS = ("device_action", "payload_count")
_JOINED_COLUMNS = (
    *POSITION_COLUMNS,
    "device_id",
    "event_ms",
    "matched",
    "last_seen_ms",
)


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change log value per key by offset, excluding deleted keys."""
    source_path = get_table_path(data_dir, "last_seen_log")
    latest_df = jobs.build_latest_table(
        spark, source_path, create_scratch_folder(spark)
    )
    return latest_df.select(*_ENTRY_COLUMNS, "device_id", *_VALUE_COLUMNS)


def last_seen_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new changes into the table built from committed ones and return each key's action."""
    dataset = Dataset(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    source_path = dataset.path("last_seen_log")
    jobs.apply_new_changes(
        spark, source_path, output_dir, until=dataset.committed("last_seen_log")
    )
    merged_df = _to_last_seen_entries(
        jobs.apply_new_changes(spark, source_path, output_dir)
    )
    return merged_df.select(
        *PARTITION_KEY, "merge_action", "log_offset", "seen_ms", "device_action"
    )


def last_seen_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the change log to the latest record per key, dropping tombstones after one day."""
    compacted_df = jobs.compact_log(
        spark, get_table_path(data_dir, "last_seen_log"), create_scratch_folder(spark)
    )
    value_bytes = F.length("record_value").cast("bigint").alias("value_bytes")
    entries_df = _to_last_seen_entries(validate_updates(compacted_df))
    return entries_df.select(
        *POSITION_COLUMNS, "record_key", "seen_ms", "is_delete", value_bytes
    )


def last_seen_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change log value with its validity interval (SCD Type 2)."""
    source_path = get_table_path(data_dir, "last_seen_log")
    return jobs.build_version_table(spark, source_path, create_scratch_folder(spark))


def device_last_seen_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's latest event by offset in each partition of the device log."""
    events_df = _to_last_seen_entries(Dataset(spark, data_dir).events())
    columns = (
        "log_partition",
        "device_id",
        "log_offset",
        "record_key",
        "seen_ms",
        *_VALUE_COLUMNS,
    )
    return get_latest_by_offset(events_df.select(*columns), "device_id")


def last_seen_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the last-seen table with the device log to find missing, stale or orphaned rows."""
    dataset = Dataset(spark, data_dir)
    return reconcile_last_seen(dataset.events(), dataset.updates())


def last_seen_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each event to the last-seen entry in effect immediately before it."""
    dataset = Dataset(spark, data_dir)
    joined_df = join_last_seen_asof(
        dataset.staged_events("history"), dataset.staged_updates()
    )
    return joined_df.select(*_JOINED_COLUMNS)


def stream_latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored latest-value table after the stream has applied all changes."""
    replay = Replay.by_offset(Dataset(spark, data_dir).log("last_seen_log"))
    latest_df = jobs.open_latest_value_table(
        spark, replay.run(start_latest_table)
    ).read()
    return _to_last_seen_entries(latest_df).select(*_ENTRY_COLUMNS, *_VALUE_COLUMNS)


def stream_snapshot_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join the device stream to a static snapshot of the last-seen table."""
    dataset = Dataset(spark, data_dir)
    snapshot_root = create_scratch_folder(spark)
    jobs.build_last_seen_snapshot(spark, dataset.path("last_seen_log"), snapshot_root)
    replay = Replay.by_offset(dataset.log("device_log"))
    output_dir = replay.run(
        joins.start_snapshot_join, snapshot=f"{snapshot_root}/snapshot"
    )
    return (
        joins.snapshot_joined_table(spark, output_dir).read().select(*_JOINED_COLUMNS)
    )


def stream_last_seen_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join the device stream to the changing last-seen table as of each event's time."""
    dataset = Dataset(spark, data_dir)
    replay = Replay.by_time(dataset.log("device_log"), dataset.log("last_seen_log"))
    return joins.joined_events(spark, replay.run(joins.start_last_seen_join)).select(
        *_JOINED_COLUMNS
    )


def last_seen_feedback_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join the device stream to a last-seen table built from the join's own output."""
    replay = Replay.by_time(Dataset(spark, data_dir).log("device_log"))
    return joins.joined_events(spark, replay.run(joins.start_feedback_join)).select(
        *_JOINED_COLUMNS
    )


def _to_last_seen_entries(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("event_ms", "seen_ms")
