"""Quarantine bad records and reconcile a job's input and output record counts."""

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidelog.columns import LOG_COLUMNS
from tidelog.execution import BatchHandler, cached, run_concurrently
from tidelog.operators.validation import get_valid_records, get_rejected_records
from tidelog.sources.logs import LOG_SCHEMA, scan_log
from tidelog.storage.batches import BatchFolders, BatchLog
from tidelog.storage.folders import Folder
from tidelog.storage.outputs import create_empty_df, write_table
from tidelog.storage.scratch import scratch_scope

QUARANTINE_SCHEMA = f"{LOG_SCHEMA}, reason string"

logger = logging.getLogger(__name__)


class RecordCounter:
    """Counts a job's input records with an `Observation` to reconcile them with its outputs."""

    def __init__(self) -> None:
        self._observation = Observation()

    def watch(self, log_df: DataFrame) -> DataFrame:
        return log_df.observe(self._observation, F.count("*").alias("records"))

    def check(self, *output_dfs: DataFrame) -> None:
        input_count = self._observation.get["records"]
        output_counts = run_concurrently(
            output_dfs[0].sparkSession, *(df.count for df in output_dfs)
        )
        if sum(output_counts) != input_count:
            raise RuntimeError(
                f"read {input_count} records, but the outputs hold {output_counts}"
            )


def write_with_quarantine(
    write_fn: Callable[[], DataFrame], validated_df: DataFrame, output: str
) -> DataFrame:
    """Run `write_fn` while concurrently writing the rejected records to `output/quarantine`."""
    result_df, _ = run_concurrently(
        validated_df.sparkSession,
        write_fn,
        lambda: write_table(
            _compact_partitions(get_rejected_records(validated_df)),
            f"{output}/quarantine",
        ),
    )
    return result_df


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the records quarantined by the batch or streaming job that writes to `output`."""
    quarantine_df = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{output}/quarantine")
    return quarantine_df.select(*LOG_COLUMNS, "reason")


def write_log_and_quarantine(validated_df: DataFrame, output: str) -> DataFrame:
    """Write valid records to `output/log` and rejected ones to `output/quarantine` in one pass."""
    spark = validated_df.sparkSession
    log_dir = Folder(spark, f"{output}/log")
    quarantine_dir = Folder(spark, f"{output}/quarantine")
    staging_dir = quarantine_dir.hidden_sibling("drafts")
    records_df = validated_df.select(*LOG_COLUMNS, "reason").fillna({"reason": "none"})
    records_df.write.partitionBy("reason").parquet(staging_dir.path)

    valid_dir = staging_dir / "reason=none"
    if not valid_dir.exists():
        create_empty_df(spark, StructType.fromDDL(LOG_SCHEMA)).write.parquet(
            valid_dir.path
        )
    log_dir.replace_with(valid_dir)
    quarantine_dir.replace_with(staging_dir)
    return scan_log(spark, log_dir.path)


class BatchIngestor:
    """Ingests the batches of a streaming or scheduled job.

    Bad records are appended to `output/quarantine`. Each completed batch writes a one-line JSON
    report to `output/reports` with the number of records that passed validation.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._quarantine = BatchLog(spark, f"{output}/quarantine", QUARANTINE_SCHEMA)
        self._reports = BatchFolders(spark, f"{output}/reports")

    def finished_batches(self) -> list[int]:
        return self._reports.numbers()

    def next_batch(self) -> int:
        """Return the id of the first batch that has not completed."""
        return self._reports.last() + 1

    @scratch_scope()
    def process(
        self,
        validated_df: DataFrame,
        batch_id: int,
        step: BatchHandler,
        screen: BatchHandler | None = None,
    ) -> None:
        """Cache the batch and run `step` on its valid records.

        If any record is invalid, `screen` is first called with the whole batch.
        """
        valid_event_ms = F.when(F.col("reason").isNull(), F.col("event_ms"))
        with cached(validated_df, fill=False):
            (metrics,) = validated_df.agg(
                F.count(valid_event_ms).alias("passed"),
                F.count("reason").alias("quarantined"),
                F.min(valid_event_ms).alias("min_event_ms"),
                F.max(valid_event_ms).alias("max_event_ms"),
            ).collect()
            if screen is not None and metrics.quarantined:
                screen(validated_df, batch_id)
            run_concurrently(
                self._spark,
                lambda: self._quarantine.append(
                    _compact_partitions(get_rejected_records(validated_df)), batch_id
                ),
                lambda: step(get_valid_records(validated_df), batch_id),
            )
        report = json.dumps(metrics.asDict())
        self._reports.write_once(
            batch_id, lambda folder: folder.write_text("report.json", report)
        )
        logger.info("batch %d: %s", batch_id, report)


def _compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance to avoid a small file per task, since bad records are sparse across the input."""
    return df.hint("rebalance")
