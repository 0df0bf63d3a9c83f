"""Persistent state for history enrichment."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.execution import BatchHandler, run_concurrently
from tidelog.operators.history import CounterWindows, PriorHistory, with_history
from tidelog.state.clock import ExpiringTable, PartitionClock
from tidelog.storage.batches import BatchFolders
from tidelog.storage.tables import StateTable

# Maps each counter scope to its grouping column.
_SCOPE_KEY_COLUMNS = {"device": "device_id", "block": "record_key"}

_COUNTER_KEYS = ("counter_key", "scope", "window_start", "log_partition")
_COUNTERS_SCHEMA = (
    "log_partition bigint, scope string, counter_key string, window_start bigint, "
    "event_count bigint"
)
_LAST_SEEN_SCHEMA = "log_partition bigint, device_id string, seen_ms bigint"
_DEVICE_KEYS = ("device_id", "log_partition")


@dataclass(frozen=True)
class HistorySnapshot:
    """Open-window `counters` and `last_seen` times as of a completed batch."""

    counters: DataFrame
    last_seen: DataFrame


class HistoryState:
    """Tracks each partition's maximum event time, open-window counters and last-seen times."""

    def __init__(
        self, spark: SparkSession, path: str, windows: CounterWindows = CounterWindows()
    ):
        self._spark = spark
        self._windows = windows
        self._clock = PartitionClock(spark, f"{path}/clock")
        self._counters = ExpiringTable(
            spark, f"{path}/counters", _COUNTERS_SCHEMA, _COUNTER_KEYS, self._clock
        )
        self._last_seen = StateTable(
            spark, f"{path}/last_seen", _LAST_SEEN_SCHEMA, _DEVICE_KEYS
        )
        self._finished = BatchFolders(spark, f"{path}/finished")

    def snapshot(self) -> HistorySnapshot:
        """Return the state as of the last fully published batch. Safe while the job is running."""
        next_batch = self._finished.last() + 1
        counters = self._counters.read(next_batch).drop("expires_ms")
        return HistorySnapshot(counters, self._last_seen.read(next_batch))

    def enrich(self, events: DataFrame, batch: int, publish: BatchHandler) -> None:
        """Enrich a batch's cached events with history, pass them to `publish`, and update state."""
        increments = self._ticks(events)
        counters, last_seen = run_concurrently(
            self._spark,
            lambda: self._counters.read_for(
                self._maybe_counted(increments, batch), before=batch
            ),
            lambda: self._last_seen.read_for(events, before=batch),
        )
        _, enriched = run_concurrently(
            self._spark,
            lambda: self._clock.advance(events, batch),
            lambda: with_history(
                events, self._windows, self._earlier(counters, last_seen, batch)
            ),
        )
        run_concurrently(
            self._spark,
            lambda: publish(enriched, batch),
            lambda: self._save_counters(increments, counters, batch),
            lambda: self._save_last_seen(events, batch),
        )
        self._finished.mark(batch)

    def _ticks(self, events: DataFrame) -> DataFrame:
        """Return one counter increment row per event and scope."""
        start = self._windows.start()
        return events.select(
            "log_partition",
            start.alias("window_start"),
            (start + self._windows.lifetime_ms).alias("expires_ms"),
            *(F.col(key).alias(scope) for scope, key in _SCOPE_KEY_COLUMNS.items()),
        ).unpivot(
            ["log_partition", "window_start", "expires_ms"],
            None,
            "scope",
            "counter_key",
        )

    def _maybe_counted(self, increments: DataFrame, batch: int) -> DataFrame:
        """Filter to windows that were open before the batch; only these can have a stored count."""
        was_open = F.col("newest_ms").between(
            F.col("window_start"), F.col("expires_ms") - 1
        )
        clock = self._clock.newest_ms("newest_ms", before=batch)
        return increments.join(clock, "log_partition").filter(was_open)

    def _earlier(
        self, counters: DataFrame, last_seen: DataFrame, batch: int
    ) -> PriorHistory:
        if batch == 0:
            return PriorHistory()
        counters = counters.withColumnRenamed("event_count", "value")
        device_counts, block_counts = (
            counters.filter(F.col("scope") == scope).withColumnRenamed(
                "counter_key", key
            )
            for scope, key in _SCOPE_KEY_COLUMNS.items()
        )
        return PriorHistory(
            self._clock.newest_ms("value", before=batch),
            device_counts,
            block_counts,
            last_seen.withColumnRenamed("seen_ms", "value"),
        )

    def _save_counters(
        self, increments: DataFrame, counters: DataFrame, batch: int
    ) -> None:
        added_count = F.count_if(F.col("event_count").isNull())
        total_count = added_count + F.coalesce(F.sum("event_count"), F.lit(0))
        updates = (
            self._clock.unexpired(increments, before=batch + 1)
            .unionByName(counters, allowMissingColumns=True)
            .groupBy(*_COUNTER_KEYS, "expires_ms")
            .agg(added_count.alias("added"), total_count.alias("event_count"))
            .filter(F.col("added") > 0)
        )
        self._counters.upsert(updates, batch)

    def _save_last_seen(self, events: DataFrame, batch: int) -> None:
        updates = events.groupBy(*_DEVICE_KEYS).agg(
            F.max_by("event_ms", "log_offset").alias("seen_ms")
        )
        self._last_seen.upsert(updates, batch)
