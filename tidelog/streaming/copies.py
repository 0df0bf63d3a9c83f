"""Streaming jobs that normalize, rekey or deduplicate a raw device log into `output/log`."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidelog.functions.times import DAY_MS
from tidelog.operators.retries import with_fingerprint
from tidelog.operators.rewriting import normalize_records, rekey_records
from tidelog.sources.logs import LOG_SCHEMA
from tidelog.state.retries import RetryDeduplicator
from tidelog.storage.batches import BatchLog
from tidelog.streaming.runner import TriggerConfig, RunningJob, StreamJob


def start_normalizing(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Re-encode documents and append them to `output/log`; quarantine malformed ones."""
    job = StreamJob(spark, output, progress, pace).claim("normalizing")
    return job.start(
        normalize_records(job.read(source)), copied_log(spark, output).append
    )


def start_rekeying(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Append documents to `output/log` keyed by device id; quarantine those without one."""
    job = StreamJob(spark, output, progress, pace).claim("rekeying")
    return job.start(rekey_records(job.read(source)), copied_log(spark, output).append)


def start_retry_filter(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    memory_ms: int = DAY_MS,
    release_every: int = 3,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Deduplicate records by key, timestamp and value, and append them unchanged to `output/log`.

    Records that lag their partition by `memory_ms` or more bypass deduplication, and state for
    records that old is evicted every `release_every` batches. Values are not decoded.
    """
    job = StreamJob(spark, output, progress, pace).claim(
        "retry_filter", memory_ms=memory_ms
    )
    deduplicator = RetryDeduplicator(spark, job.state_path, memory_ms, release_every)
    null_reason = F.lit(None).cast("string")
    records = with_fingerprint(job.read(source)).withColumn("reason", null_reason)
    return job.start(
        records, partial(deduplicator.filter, publish=copied_log(spark, output).append)
    )


def copied_log(spark: SparkSession, output: str) -> BatchLog:
    """Return the output log of a normalizing, rekeying or retry filter job."""
    return BatchLog(spark, f"{output}/log", LOG_SCHEMA)
