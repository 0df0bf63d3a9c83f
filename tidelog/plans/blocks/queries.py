"""Counts, reports, estimates and forecasts for the blocks in `device_log`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.columns import POSITION_COLUMNS
from tidelog.functions.labels import format_labels
from tidelog.functions.times import MINUTE_MS, window_start
from tidelog.jobs import learning, summaries
from tidelog.jobs.lists import LIST_KEYS, list_devices
from tidelog.operators.counts import count_windows, with_window_end
from tidelog.operators.documents import decode_published
from tidelog.operators.joins import join_final_window_count
from tidelog.operators.lists import merge_list_segments
from tidelog.operators.stamping import COUNT_LABEL
from tidelog.plans.dataset import Dataset, get_table_path
from tidelog.reports import blocks as reports
from tidelog.storage.scratch import create_scratch_folder
from tidelog.streaming import joins
from tidelog.streaming.devices import BLOCK_KEYS, event_count_table, start_event_counts
from tidelog.streaming.replay import Replay


def key_count_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per block and minute."""
    events_df = Dataset(spark, data_dir).events()
    return with_window_end(
        count_windows(events_df, ["record_key"], name="event_count"), MINUTE_MS
    )


def stream_key_count_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's event counts per block and minute."""
    replay = Replay.by_offset(Dataset(spark, data_dir).log("device_log"))
    table = event_count_table(
        spark, replay.run(start_event_counts, keys=BLOCK_KEYS), BLOCK_KEYS
    )
    counts_df = table.read().select(*table.keys, F.col("count").alias("event_count"))
    return with_window_end(counts_df, MINUTE_MS)


def collect_list_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect device IDs per partition, block and minute, in arrival order."""
    segments_df = list_devices(
        spark, get_table_path(data_dir, "device_log"), create_scratch_folder(spark)
    )
    lists_df = merge_list_segments(segments_df, LIST_KEYS)
    return lists_df.withColumnsRenamed(
        {"item_count": "event_count", "items": "device_ids"}
    )


def window_count_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to the final count for its block and minute, also adding it to `meta`."""
    return _select_event_counts(
        join_final_window_count(Dataset(spark, data_dir).staged_events("meta"))
    )


def stream_window_count_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's output events, with their block's running count in `meta`."""
    replay = Replay.by_offset(Dataset(spark, data_dir).log("device_log"))
    log_df = joins.counted_log(spark, replay.run(joins.start_window_count_join)).read()
    derived_columns = {
        "window_start": window_start(MINUTE_MS),
        "count_in_window": F.col("meta")[COUNT_LABEL].cast("bigint"),
    }
    return _select_event_counts(decode_published(log_df).withColumns(derived_columns))


def block_activity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize events, active devices, new devices and the peak minute per block and hour."""
    return reports.summarize_hourly_activity(Dataset(spark, data_dir).events())


def block_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which a block's event count reached ten times its prior-hour average."""
    return reports.detect_spikes(Dataset(spark, data_dir).events())


def linked_block_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of blocks that must share a partition to keep each device's history together."""
    return reports.find_linked_block_groups(Dataset(spark, data_dir).events())


def approx_distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices from sketches: per block and day, per block, per day and overall."""
    source_path = get_table_path(data_dir, "device_log")
    sketches_df = summaries.sketch_distinct_devices(
        spark, source_path, create_scratch_folder(spark)
    )
    return summaries.estimate_distinct_devices(sketches_df)


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each block's median and tail quantiles of the time since a device was last seen."""
    return reports.estimate_gap_quantiles(Dataset(spark, data_dir).staged_events())


def block_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each block's next-minute event count for every active minute of the last day."""
    source_path = get_table_path(data_dir, "device_log")
    return learning.backtest_load_forecast(
        spark, source_path, create_scratch_folder(spark)
    )


def _select_event_counts(events_df: DataFrame) -> DataFrame:
    meta_text = format_labels("meta").alias("meta_text")
    return events_df.select(
        *POSITION_COLUMNS,
        "record_key",
        "device_id",
        "window_start",
        "count_in_window",
        meta_text
    )
