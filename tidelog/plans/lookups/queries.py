"""Lookup queries that return one row per distinct request in `lookup_requests`."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.jobs import lookups
from tidelog.jobs.words import backfill_word_counts
from tidelog.plans.dataset import Dataset
from tidelog.storage.scratch import create_scratch_folder
from tidelog.streaming.history import start_enrichment, start_fan_out
from tidelog.streaming.live import answer_from_enrichment_state, answer_from_live_state
from tidelog.streaming.replay import Replay
from tidelog.streaming.runner import TriggerConfig
from tidelog.streaming.words import start_windowed_word_count


def word_count_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up a word's count over a time range from the stored per-minute counts."""
    dataset = Dataset(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    backfill_word_counts(spark, dataset.path("text_log"), output_dir)
    requests_path = dataset.path("lookup_requests")
    return lookups.answer_word_requests(
        spark, requests_path, f"{output_dir}/counts", output_dir
    )


def block_count_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up a block's event count and peak minute in a time range from the per-minute counts."""
    dataset = Dataset(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    lookups.backfill_block_counts(spark, dataset.path("device_log"), output_dir)
    requests_path = dataset.path("lookup_requests")
    return lookups.answer_block_requests(
        spark, requests_path, f"{output_dir}/counts", output_dir
    )


def device_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up when and where a device was last seen within a time range."""
    dataset = Dataset(spark, data_dir)
    requests_path = dataset.path("lookup_requests")
    source_path = dataset.path("device_log")
    return lookups.answer_device_requests(
        spark, requests_path, source_path, create_scratch_folder(spark)
    )


def state_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up a device's or block's open counters and last-seen time in saved enrichment state."""
    dataset = Dataset(spark, data_dir)
    replay = Replay.by_offset(dataset.log("device_log"))
    replay.run(start_enrichment)
    requests_path = dataset.path("lookup_requests")
    return answer_from_enrichment_state(
        spark, requests_path, replay.progress, create_scratch_folder(spark)
    )


def live_state_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve word and device lookups after each micro-batch while both streams are running.

    `batches_read` distinguishes successive results for the same request.
    """
    dataset = Dataset(spark, data_dir)
    trigger = TriggerConfig(interval="200 milliseconds")
    requests_path = dataset.path("lookup_requests")
    text_replay, device_replay = (
        Replay.by_offset(dataset.log(name)) for name in ("text_log", "device_log")
    )
    result_dfs = []
    with (
        text_replay.start(start_windowed_word_count, pace=trigger) as word_count_job,
        device_replay.start(start_fan_out, pace=trigger) as fan_out_job,
    ):
        for batch_index, _ in zip(text_replay.deliveries(), device_replay.deliveries()):
            word_count_job.catch_up()
            fan_out_job.catch_up()
            output_dir = create_scratch_folder(spark)
            result_df = answer_from_live_state(
                spark,
                requests_path,
                text_replay.output,
                device_replay.output,
                output_dir,
            )
            result_dfs.append(
                result_df.select(F.lit(batch_index + 1).alias("batches_read"), "*")
            )
    return reduce(DataFrame.unionByName, result_dfs)
