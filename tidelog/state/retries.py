"""State for deduplicating retries across batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.execution import BatchHandler, cached, run_concurrently
from tidelog.operators.retries import deduplicate_retries
from tidelog.state.clock import ExpiringTable, PartitionClock

_SCHEMA = "log_partition bigint, fingerprint binary, event_ms bigint"


class RetryDeduplicator(ExpiringTable):
    """Stores fingerprints of records less than `memory_ms` behind their partition's clock."""

    def __init__(
        self, spark: SparkSession, path: str, memory_ms: int, release_every: int
    ):
        keys = ["fingerprint", "log_partition"]
        clock = PartitionClock(spark, f"{path}/clock")
        super().__init__(
            spark, f"{path}/fingerprints", _SCHEMA, keys, clock, release_every
        )
        self._memory_ms = memory_ms

    def filter(self, records: DataFrame, batch: int, publish: BatchHandler) -> None:
        """Deduplicate a batch's cached, fingerprinted records and pass the result to `publish`."""
        self._clock.advance(records, batch)
        max_event_times = self._clock.newest_ms("value", before=batch)
        fingerprints = self.read_for(records, before=batch)
        with cached(
            deduplicate_retries(records, self._memory_ms, max_event_times, fingerprints)
        ) as deduplicated:
            checked = deduplicated.filter(~F.col("unchecked"))
            entries = checked.withColumn(
                "expires_ms", F.col("event_ms") + self._memory_ms
            )
            run_concurrently(
                records.sparkSession,
                lambda: publish(deduplicated, batch),
                lambda: self.upsert(entries, batch),
            )
