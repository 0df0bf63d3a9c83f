"""Readers for keyed, partitioned, append-only logs stored in Parquet files or a Kafka topic."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tidelog.columns import LOG_COLUMNS, POSITION_COLUMNS
from tidelog.execution import get_core_count
from tidelog.operators.validation import (
    get_valid_records,
    validate_events,
    validate_lines,
    validate_updates,
)
from tidelog.sources import kafka

ENVELOPE_SCHEMA = "log_offset bigint, log_partition bigint, topic string, record_ts timestamp, record_key string"
LOG_SCHEMA = f"{ENVELOPE_SCHEMA}, record_value binary"

# Maximum tasks per input split. When a scan has fewer splits than cores, each is only a few MB.
_TASKS_PER_SPLIT = 8

# Streams cache each micro-batch, so its size is capped. Excess input is deferred, never dropped.
BATCH_BYTES_PER_CORE = 128 << 20
BATCH_RECORDS_PER_CORE = 1_000_000
_MIN_BATCH_CORES = 8


def scan_log(spark: SparkSession, location: str) -> DataFrame:
    """Read all records of a log without repartitioning."""
    if kafka.is_topic(location):
        reader_options = kafka.source_options(location, get_core_count(spark))
        return kafka.from_kafka_messages(
            spark.read.load(format="kafka", **reader_options)
        )
    return spark.read.schema(LOG_SCHEMA).parquet(location).select(*LOG_COLUMNS)


def read_log(spark: SparkSession, location: str) -> DataFrame:
    """Read all records of a log, repartitioning small scans to parallelize decoding."""
    return repartition_small_scan(scan_log(spark, location), *POSITION_COLUMNS)


def stream_log(
    spark: SparkSession, location: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a log as a stream, with a default batch size limit that `options` can override.

    Files must contain all columns. They are processed in write order, and each partition's
    offsets must increase from batch to batch.
    """
    options, cores = dict(options or {}), max(get_core_count(spark), _MIN_BATCH_CORES)
    if kafka.is_topic(location):
        limit = {"maxOffsetsPerTrigger": str(cores * BATCH_RECORDS_PER_CORE)}
        reader_options = {
            **kafka.source_options(location, get_core_count(spark)),
            **limit,
            **options,
        }
        return kafka.from_kafka_messages(
            spark.readStream.load(format="kafka", **reader_options)
        )
    if not any(name.lower().endswith("pertrigger") for name in options):
        options["maxBytesPerTrigger"] = str(cores * BATCH_BYTES_PER_CORE)
    reader_options = {"recursiveFileLookup": "true", **options}
    return (
        spark.readStream.schema(LOG_SCHEMA).options(**reader_options).parquet(location)
    )


def repartition_small_scan(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scan that would otherwise leave at least half the cores idle."""
    num_splits = df.rdd.getNumPartitions()
    num_tasks = min(get_core_count(df.sparkSession), num_splits * _TASKS_PER_SPLIT)
    return (
        df.repartition(num_tasks, *unique_key)
        if 0 < 2 * num_splits <= num_tasks
        else df
    )


def scan_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read all records of a text log, with `event_ms`, `line` and a `reason` if invalid."""
    return validate_lines(scan_log(spark, location))


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the text log records that have a value, with `event_ms` and `line`."""
    return get_valid_records(validate_lines(read_log(spark, location)))


def read_events(spark: SparkSession, location: str) -> DataFrame:
    """Read the valid events from a device log: parseable documents with a key and an ID."""
    return get_valid_records(validate_events(read_log(spark, location)))


def read_updates(spark: SparkSession, location: str) -> DataFrame:
    """Read the valid updates from a changelog, with an `is_delete` flag."""
    return get_valid_records(validate_updates(read_log(spark, location)))
