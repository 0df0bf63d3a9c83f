"""Per-partition tracking of offset and event-time progress."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.columns import TIME_ORDER_COLUMNS
from tidelog.execution import run_concurrently
from tidelog.operators.lateness import drop_late_records
from tidelog.storage.tables import COMPACTION_INTERVAL, SnapshotTable, StateTable


class PartitionClock(SnapshotTable):
    """Tracks the last `log_offset` and maximum `event_ms` of each partition."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, "log_partition bigint, log_offset bigint, event_ms bigint"
        )

    def advance(self, records: DataFrame, batch: int) -> None:
        """Save the clock after a batch. Fails if an offset is at or below the saved offset."""
        saved = self.read(before=batch).withColumnRenamed("log_offset", "saved_offset")
        first_offset = F.min("log_offset")
        saved_offset = F.max("saved_offset")
        error_message = F.format_string(
            "partition %d delivered offset %d after offset %d",
            "log_partition",
            first_offset,
            saved_offset,
        )
        last_offset = F.when(
            first_offset <= saved_offset, F.raise_error(error_message)
        ).otherwise(F.coalesce(F.max("log_offset"), saved_offset))
        updated = (
            records.select(*TIME_ORDER_COLUMNS)
            .unionByName(saved, allowMissingColumns=True)
            .groupBy("log_partition")
            .agg(last_offset.alias("log_offset"), F.max("event_ms").alias("event_ms"))
        )
        self.replace(updated, batch)

    def admit(
        self, records: DataFrame, batch: int, window_ms: int, grace_ms: int | None
    ) -> DataFrame:
        """Advance the clock with a batch's cached records and return those that aren't late."""
        _, on_time_records = run_concurrently(
            records.sparkSession,
            lambda: self.advance(records, batch),
            lambda: drop_late_records(
                records, window_ms, grace_ms, self.read(before=batch)
            ),
        )
        return on_time_records

    def newest_ms(self, output_col: str, before: int | None) -> DataFrame:
        """Return each `log_partition` with its maximum event time as `output_col`."""
        return self.read(before).select(
            "log_partition", F.col("event_ms").alias(output_col)
        )

    def unexpired(self, df: DataFrame, before: int | None) -> DataFrame:
        """Return rows whose partition clock hadn't reached `expires_ms` before the given batch."""
        joined = df.join(self.newest_ms("_newest_ms", before), "log_partition")
        return joined.filter(F.col("_newest_ms") < F.col("expires_ms")).select(
            df.columns
        )


class ExpiringTable(StateTable):
    """A table whose rows expire once their partition's clock reaches `expires_ms`.

    Reads exclude expired rows immediately, and the next compaction reclaims their space.
    """

    releases_rows = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        clock: PartitionClock,
        compact_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(
            spark, path, f"{schema}, expires_ms bigint", keys, compact_every
        )
        self._clock = clock

    def read(self, before: int | None = None) -> DataFrame:
        return self._clock.unexpired(super().read(before), before)
