"""Queries that decode, validate and transform the JSON documents in `device_log`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.columns import POSITION_COLUMNS
from tidelog.functions.labels import format_labels
from tidelog.jobs import documents as jobs
from tidelog.operators.documents import OK, decode_documents, decode_published
from tidelog.operators.history import flatten_enriched
from tidelog.operators.stamping import add_record_metadata
from tidelog.plans.dataset import Dataset, get_table_path
from tidelog.storage.scratch import create_scratch_folder
from tidelog.streaming import copies as streams
from tidelog.streaming.replay import Replay
from tidelog.streaming.runner import RunningJob

_SCALAR_COLUMNS = ("device_id", "device_action", "payload_count", "payload_ms")


def device_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record as a typed row with its parse status."""
    parsed_df = jobs.ingest_documents(
        spark, get_table_path(data_dir, "device_log"), create_scratch_folder(spark)
    )
    return _with_meta_text(parsed_df).select(
        *POSITION_COLUMNS,
        "record_key",
        "status",
        *_SCALAR_COLUMNS,
        "history.*",
        "meta_text",
    )


def device_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that can't be enriched, with their rejection reason and raw bytes."""
    rejected_df = jobs.validate_log(
        spark, get_table_path(data_dir, "device_log"), create_scratch_folder(spark)
    )
    return rejected_df.select(
        *POSITION_COLUMNS,
        "reason",
        "record_key",
        F.hex("record_value").alias("value_hex"),
    )


def device_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the log and return each document's re-encoded JSON and decoded fields."""
    log_df = jobs.normalize_log(
        spark, get_table_path(data_dir, "device_log"), create_scratch_folder(spark)
    )
    return _decode_normalized_documents(log_df)


def stream_device_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the log as a stream and return the re-encoded JSON and decoded fields."""
    return _decode_normalized_documents(
        _replay_and_read_output(spark, data_dir, streams.start_normalizing)
    )


def device_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the log from block to device ID and return the decoded output."""
    log_df = jobs.rekey_log(
        spark, get_table_path(data_dir, "device_log"), create_scratch_folder(spark)
    )
    return _decode_rekeyed_documents(log_df)


def stream_device_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the log by device ID as a stream and return the decoded output."""
    return _decode_rekeyed_documents(
        _replay_and_read_output(spark, data_dir, streams.start_rekeying)
    )


def device_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parseable document with its record's timestamp, minute window and position."""
    return _with_meta_text(
        flatten_enriched(_read_documents_with_metadata(spark, data_dir))
    ).select(
        *POSITION_COLUMNS,
        "device_id",
        "event_ms",
        "window_start",
        "device_count",
        "block_count",
        "last_seen_ms",
        "meta_text",
    )


def device_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parseable document's original `meta` and the lineage labels that replace it."""
    documents_df = _with_meta_text(_read_documents_with_metadata(spark, data_dir))
    return documents_df.select(
        *POSITION_COLUMNS, "device_id", "sent_meta_text", "meta_text"
    )


def stream_retry_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw stream's records after deduplicating retries."""
    return _replay_and_read_output(spark, data_dir, streams.start_retry_filter).select(
        *POSITION_COLUMNS,
        "record_key",
        F.unix_millis("record_ts").alias("event_ms"),
        F.length("record_value").cast("bigint").alias("value_bytes"),
    )


def _replay_and_read_output(
    spark: SparkSession, data_dir: str, start_job: Callable[..., RunningJob]
) -> DataFrame:
    replay = Replay.by_offset(Dataset(spark, data_dir).log("device_log"))
    return streams.copied_log(spark, replay.run(start_job)).read()


def _decode_normalized_documents(log_df: DataFrame) -> DataFrame:
    return _with_meta_text(decode_published(log_df)).select(
        *POSITION_COLUMNS,
        "record_key",
        "event_ms",
        F.col("record_value").cast("string").alias("value_json"),
        *_SCALAR_COLUMNS,
        "history.last_seen_ms",
        "meta_text",
    )


def _decode_rekeyed_documents(log_df: DataFrame) -> DataFrame:
    return _with_meta_text(flatten_enriched(decode_published(log_df))).select(
        *POSITION_COLUMNS,
        F.col("record_key").alias("new_key"),
        "event_ms",
        "device_action",
        "payload_count",
        "last_seen_ms",
        "meta_text",
    )


def _read_documents_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded_df = decode_documents(Dataset(spark, data_dir).log("device_log"))
    valid_df = decoded_df.filter(F.col("status") == OK)
    return add_record_metadata(
        valid_df.withColumn("sent_meta_text", format_labels("meta"))
    )


def _with_meta_text(documents_df: DataFrame) -> DataFrame:
    return documents_df.withColumn("meta_text", format_labels("meta"))
