"""Batch, incremental and streaming history enrichment queries for `device_log`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.columns import POSITION_COLUMNS
from tidelog.functions.times import DAY_MS, HOUR_MS
from tidelog.jobs import history as jobs
from tidelog.jobs.change_logs import open_latest_value_table
from tidelog.jobs.corrections import correct_history
from tidelog.operators.documents import decode_published
from tidelog.operators.history import (
    CounterWindows,
    flatten_enriched,
    with_global_history,
    with_table_history,
    with_warm_start,
)
from tidelog.operators.stamping import restore_source_position
from tidelog.plans.dataset import Dataset, get_table_path
from tidelog.storage.batches import BATCH_COLUMN
from tidelog.storage.scratch import create_scratch_folder, stage
from tidelog.streaming import history as streams
from tidelog.streaming.replay import Replay
from tidelog.streaming.tables import start_latest_table

_EVENT_COLUMNS = (*POSITION_COLUMNS, "record_key", "device_id")
_PAYLOAD_COLUMNS = ("device_id", "device_action", "payload_count")
_HISTORY_COLUMNS = (
    "event_ms",
    "window_start",
    "device_count",
    "block_count",
    "last_seen_ms",
)
_ENRICHED_COLUMNS = (
    *POSITION_COLUMNS,
    "topic",
    "record_key",
    *_PAYLOAD_COLUMNS,
    *_HISTORY_COLUMNS,
)


def device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill and return each event enriched with its per-partition history."""
    enriched_df = jobs.backfill_history(
        spark, get_table_path(data_dir, "device_log"), create_scratch_folder(spark)
    )
    return flatten_enriched(enriched_df).select(*_ENRICHED_COLUMNS)


def device_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each enriched event as a JSON document for downstream consumers."""
    exported_df = jobs.export_history(
        spark, get_table_path(data_dir, "device_log"), create_scratch_folder(spark)
    )
    value_json = F.col("record_value").cast("string").alias("value_json")
    return exported_df.select(*POSITION_COLUMNS, "record_key", value_json)


def device_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of metrics collected during the backfill write."""
    source_path = get_table_path(data_dir, "device_log")
    return jobs.backfill_with_metrics(spark, source_path, create_scratch_folder(spark))


def device_reingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event per block from a second job that reads only the exported JSON log."""
    export_dir = create_scratch_folder(spark)
    jobs.export_history(spark, get_table_path(data_dir, "device_log"), export_dir)
    latest_df = jobs.reingest_enriched_log(
        spark, f"{export_dir}/log", create_scratch_folder(spark)
    )
    return latest_df.select(
        "log_partition",
        "record_key",
        "log_offset",
        *_PAYLOAD_COLUMNS,
        *_HISTORY_COLUMNS,
    )


def device_strict_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why each partition stops when invalid records are treated as fatal."""
    source_path = get_table_path(data_dir, "device_log")
    return jobs.backfill_until_bad_record(
        spark, source_path, create_scratch_folder(spark)
    )


def device_history_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich new events using the state saved by a previous run up to the committed offsets."""
    dataset = Dataset(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    source_path = dataset.path("device_log")
    jobs.enrich_new_records(
        spark, source_path, output_dir, until=dataset.committed("device_log")
    )
    new_events_df = jobs.enrich_new_records(spark, source_path, output_dir)
    return flatten_enriched(new_events_df).select(*_EVENT_COLUMNS, *_HISTORY_COLUMNS)


def device_history_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute history, seeding each device's initial last-seen time from `last_seen_log`."""
    dataset = Dataset(spark, data_dir)
    history_df = stage(
        dataset.history().select(
            *_EVENT_COLUMNS, *_HISTORY_COLUMNS, "previous_ms", "history"
        )
    )
    return with_warm_start(history_df, dataset.staged_updates()).select(
        *_EVENT_COLUMNS, *_HISTORY_COLUMNS, "seen_source"
    )


def device_history_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute history in event-time order across all partitions, without window expiry."""
    events_df = Dataset(spark, data_dir).staged_events("history")
    return with_global_history(events_df).select(*_EVENT_COLUMNS, *_HISTORY_COLUMNS)


def history_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the before and after event-time history of existing events affected by new ones."""
    dataset = Dataset(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    correct_history(
        spark,
        dataset.path("device_log"),
        output_dir,
        until=dataset.committed("device_log"),
    )
    return correct_history(spark, dataset.path("device_log"), output_dir).drop(
        BATCH_COLUMN
    )


def device_history_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute history with one-hour windows and a six-hour retention period for late events."""
    history_df = Dataset(spark, data_dir).history(
        CounterWindows(HOUR_MS, retention_ms=6 * HOUR_MS)
    )
    return history_df.select(*_EVENT_COLUMNS, *_HISTORY_COLUMNS, "expired")


def device_history_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late events whose counts were zeroed by window expiry, with their full counts."""
    expired_df = Dataset(spark, data_dir).history().filter("expired")
    return expired_df.select(
        *_EVENT_COLUMNS,
        "window_start",
        "newest_window_start",
        "full_device_count",
        "full_block_count",
    )


def device_prior_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event, count earlier arrivals with the same device, partition and day."""
    history_df = Dataset(spark, data_dir).history(CounterWindows(DAY_MS))
    return history_df.select(
        *POSITION_COLUMNS, "device_id", "window_start", "device_count"
    )


def block_prior_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event, count earlier arrivals with the same block, partition and day."""
    history_df = Dataset(spark, data_dir).history(CounterWindows(DAY_MS))
    return history_df.select(
        *POSITION_COLUMNS, "record_key", "window_start", "block_count"
    )


def device_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its device's per-partition last-seen time and a first-seen flag."""
    is_first = F.col("previous_ms").isNull().alias("first_sighting")
    history_df = Dataset(spark, data_dir).history()
    return history_df.select(
        *POSITION_COLUMNS, "device_id", "event_ms", "last_seen_ms", is_first
    )


def event_history_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute history for the typed `events` table by user and event type, using daily windows."""
    # Declaring `ts` as timestamp reads timezone-naive values as UTC in any session time zone.
    reader = spark.read.schema(
        "event_id bigint, ts timestamp, user_id bigint, event_type string"
    )
    non_null_df = reader.parquet(get_table_path(data_dir, "events")).dropna()
    events_df = stage(
        non_null_df.withColumns(
            {"event_ms": F.unix_millis("ts"), "row_id": F.monotonically_increasing_id()}
        ).drop("ts")
    )
    order_columns = ["event_ms", "event_id"]
    return with_table_history(
        events_df, "user_id", "event_type", order_columns, "row_id", DAY_MS
    ).select(
        "event_id",
        "user_id",
        "event_type",
        "event_ms",
        "window_start",
        F.col("actor_count").alias("user_count"),
        F.col("group_count").alias("type_count"),
        "last_seen_ms",
    )


def stream_device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment stream and decode the events it publishes."""
    output_dir = _build_replay(spark, data_dir).run(streams.start_enrichment)
    return _read_published_events(spark, output_dir).select(*_ENRICHED_COLUMNS)


def stream_device_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrichment stream's text output per event, labelled with the application name."""
    label_key = "applicationId"
    app_name = "fleet-enricher"
    output_dir = _build_replay(spark, data_dir).run(
        streams.start_enrichment, labels={label_key: app_name}, text=True
    )
    # Values may contain newlines, so use the trailing label as the record delimiter.
    record_suffix = f", {label_key}={app_name}}}]"
    lines_df = streams.event_lines(spark, output_dir).read(lineSep=f"{record_suffix}\n")
    lineage = F.substring_index("line", "], meta={partition=", -1)
    return lines_df.select(
        F.substring_index(lineage, ",", 1).cast("bigint").alias("log_partition"),
        F.regexp_extract(lineage, r"offset=(-?\d+)", 1)
        .cast("bigint")
        .alias("log_offset"),
        F.concat("line", F.lit(record_suffix)).alias("line"),
    )


def stream_device_history_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the stream at the committed offsets and tag enriched events with their run number."""
    dataset = Dataset(spark, data_dir)
    replay = Replay.around(dataset.log("device_log"), dataset.committed("device_log"))
    enriched_log = streams.enriched_log(spark, replay.output)
    stop_batch_id, _ = [
        enriched_log.last_batch() for _ in replay.runs(streams.start_enrichment)
    ]
    run_no = (
        F.when(F.col(BATCH_COLUMN) <= stop_batch_id, 1).otherwise(2).alias("run_no")
    )
    events_df = _read_published_events(spark, replay.output)
    return events_df.select(
        *POSITION_COLUMNS, run_no, "record_key", "device_id", *_HISTORY_COLUMNS
    )


def stream_device_reingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event per block from a second stream that consumes the enriched log."""
    replay = _build_replay(spark, data_dir)
    consumer_dir = create_scratch_folder(spark)
    for _ in replay.runs(streams.start_enrichment):
        start_latest_table(
            spark, f"{replay.output}/log", consumer_dir, f"{consumer_dir}/progress"
        ).wait()
    latest_df = open_latest_value_table(spark, consumer_dir).read()
    return latest_df.select(
        "log_partition", "record_key", "log_offset", *_PAYLOAD_COLUMNS, "event_ms"
    )


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fan-out stream's last-seen table to the per-device record counts from its log."""
    output_dir = _build_replay(spark, data_dir).run(streams.start_fan_out)
    join_keys = ["log_partition", "device_id"]
    counts_df = _read_published_events(spark, output_dir).groupBy(join_keys).count()
    last_seen_df = flatten_enriched(streams.last_event_table(spark, output_dir).read())
    return last_seen_df.join(counts_df, join_keys, "left").select(
        *join_keys,
        "log_offset",
        "record_key",
        *_HISTORY_COLUMNS,
        F.col("count").alias("logged_events"),
    )


def stream_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts raised when a device reaches 10 events, or a block 20, within a minute."""
    output_dir = _build_replay(spark, data_dir).run(streams.start_burst_alerts)
    return streams.burst_alert_log(spark, output_dir).read().drop(BATCH_COLUMN)


def open_window_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counters in the enrichment stream's checkpoint after it consumes the full log."""
    replay = _build_replay(spark, data_dir)
    replay.run(streams.start_enrichment)
    return streams.open_counters(spark, replay.progress)


def _build_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.by_offset(Dataset(spark, data_dir).log("device_log"))


def _read_published_events(spark: SparkSession, output_dir: str) -> DataFrame:
    decoded_df = decode_published(streams.enriched_log(spark, output_dir).read())
    return flatten_enriched(restore_source_position(decoded_df))
