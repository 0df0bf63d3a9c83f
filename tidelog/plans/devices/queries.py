"""Reports, estimates, models and alerts for the devices in `device_log`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.columns import POSITION_COLUMNS
from tidelog.functions.times import MINUTE_MS
from tidelog.jobs import learning, summaries
from tidelog.operators.joins import with_trailing_count
from tidelog.operators.sessions import sessionize
from tidelog.plans.dataset import Dataset, get_table_path
from tidelog.reports import devices as reports
from tidelog.storage.batches import BATCH_COLUMN
from tidelog.storage.scratch import create_scratch_folder, stage
from tidelog.streaming import devices as streams
from tidelog.streaming.replay import Replay


def device_trailing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its device and block event counts over the preceding 60 seconds."""
    events_df = Dataset(spark, data_dir).staged_events()
    device_counts_df = stage(
        with_trailing_count(events_df, "device_id", MINUTE_MS, "device_count")
    )
    counts_df = with_trailing_count(
        device_counts_df, "record_key", MINUTE_MS, "block_count"
    )
    return counts_df.select(
        *POSITION_COLUMNS,
        "record_key",
        "device_id",
        "event_ms",
        "device_count",
        "block_count"
    )


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's events, splitting on inactivity gaps longer than 30 minutes."""
    return sessionize(Dataset(spark, data_dir).events(), 30 * MINUTE_MS)


def silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices inactive for at least six hours, with the block and action of their last event."""
    return reports.silent_devices(Dataset(spark, data_dir).events())


def device_block_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events where a device's block differs from that of its previous event."""
    return reports.detect_block_changes(Dataset(spark, data_dir).staged_events())


def payload_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-device drift of payload time, which enrichment overwrites, from record time."""
    return reports.compute_clock_drift(Dataset(spark, data_dir).events())


def approx_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each device with new events was seen before, using a persisted Bloom filter."""
    dataset = Dataset(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    source_path = dataset.path("device_log")
    summaries.summarize_seen_devices(
        spark, source_path, output_dir, until=dataset.committed("device_log")
    )
    return summaries.flag_returning_devices(spark, source_path, output_dir)


def denied_action_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new event's denial probability with a model trained on past events' history."""
    dataset = Dataset(spark, data_dir)
    source_path = dataset.path("device_log")
    commits_path = dataset.path("read_commits")
    return learning.score_new_denials(
        spark, source_path, commits_path, create_scratch_folder(spark)
    )


def device_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's volume, burstiness and roaming, and assign it to one of four clusters."""
    source_path = get_table_path(data_dir, "device_log")
    return learning.cluster_devices(spark, source_path, create_scratch_folder(spark))


def device_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each event by how far its time gap and burst size deviate from the device's baseline."""
    source_path = get_table_path(data_dir, "device_log")
    return learning.score_anomalies(spark, source_path, create_scratch_folder(spark))


def stream_action_count_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's event counts per device, action and minute."""
    replay = Replay.by_offset(Dataset(spark, data_dir).log("device_log"))
    keys = streams.DEVICE_ACTION_KEYS
    output_dir = replay.run(streams.start_event_counts, keys=keys)
    table = streams.event_count_table(spark, output_dir, keys)
    return table.read().select(*table.keys, F.col("count").alias("event_count"))


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts the streaming job emits whenever a device is inactive for six hours."""
    replay = Replay.by_time(Dataset(spark, data_dir).log("device_log"))
    alert_log = streams.silence_alert_log(
        spark, replay.run(streams.start_silence_alerts)
    )
    return alert_log.read().drop(BATCH_COLUMN)
