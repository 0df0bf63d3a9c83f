"""Operational health checks to run before tuning or restarting a job."""

from pyspark.sql import DataFrame, SparkSession

from tidelog.operators.documents import decode_documents
from tidelog.operators.validation import validate_events
from tidelog.plans.dataset import Dataset
from tidelog.reports import health as reports
from tidelog.sources.logs import scan_log
from tidelog.streaming import archive
from tidelog.streaming.replay import Replay
from tidelog.streaming.runner import TriggerConfig, RunningJob

_LOG_NAMES = ("device_log", "text_log", "last_seen_log")


def restart_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the resume offset and unread backlog for each partition of every log."""
    dataset = Dataset(spark, data_dir)
    logs = {name: scan_log(spark, dataset.path(name)) for name in _LOG_NAMES}
    return reports.restart_backlog(logs, dataset.commits())


def stream_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all three logs into an archive, verify it and return its manifest."""
    dataset = Dataset(spark, data_dir)

    def start_job(
        session: SparkSession, *paths: str, pace: TriggerConfig
    ) -> RunningJob:
        *source_paths, output_dir, checkpoint_dir = paths
        sources_by_name = dict(zip(_LOG_NAMES, source_paths))
        return archive.start_archiving(
            session, sources_by_name, output_dir, checkpoint_dir, pace=pace
        )

    output_dir = Replay.by_offset(
        *(scan_log(spark, dataset.path(name)) for name in _LOG_NAMES)
    ).run(start_job)
    archive.verify_archive(spark, output_dir)
    return archive.archive_manifest(spark, output_dir).read()


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid records, out-of-order arrivals and the hottest block per device log partition."""
    return reports.partition_health(
        validate_events(Dataset(spark, data_dir).log("device_log"))
    )


def retention_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many history counts would be incorrect under each counter retention setting."""
    return reports.retention_tradeoff(Dataset(spark, data_dir).history())


def unknown_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON fields that producers send but the fixed schema drops."""
    decoded_df = decode_documents(Dataset(spark, data_dir).log("device_log"))
    return reports.unknown_field_census(decoded_df)
