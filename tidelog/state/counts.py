"""Incrementally updated state tables for counts and word occurrences."""

from contextlib import nullcontext
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidelog.execution import cached
from tidelog.functions.times import DAY_MS, window_start
from tidelog.operators.broadcasts import broadcast_if_small, prefilter_by_keys
from tidelog.state.clock import PartitionClock
from tidelog.storage.batches import BATCH_COLUMN
from tidelog.storage.scratch import stage
from tidelog.storage.tables import (
    COMPACTION_INTERVAL,
    KeyedTable,
    PartitionedTable,
    StateTable,
    is_small_table,
)

# Maximum windows to list in a pushdown filter so the scan can skip the others. Larger sets use
# a single range filter.
MAX_FILTER_WINDOWS = 64


class CountTable(StateTable):
    """A running `count` per key, with its value before the last update in `previous_count`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_schema: str,
        compact_every: int = COMPACTION_INTERVAL,
    ):
        schema = f"{key_schema}, previous_count bigint, count bigint"
        super().__init__(
            spark, path, schema, StructType.fromDDL(key_schema).names, compact_every
        )

    def add(self, counts: DataFrame, batch: int) -> DataFrame:
        """Add a batch's counts (one row per key) to the totals and return the changed rows."""
        if self._can_ask_store(before=batch):
            with cached(counts, fill=False):
                self.upsert(self._added_to(self._ask_store(counts), counts), batch)
        else:
            self.upsert(self._added_by_scan(counts, batch), batch)
        return self.changed_in([batch])

    def _added_by_scan(self, counts: DataFrame, batch: int) -> DataFrame:
        return self._added_to(self._stored(before=batch), counts)

    def _added_to(self, stored: DataFrame, counts: DataFrame) -> DataFrame:
        previous = F.coalesce(F.max_by("count", BATCH_COLUMN), F.lit(0))
        return (
            stored.unionByName(
                counts.withColumnRenamed("count", "added"), allowMissingColumns=True
            )
            .groupBy(self.keys)
            .agg(
                previous.alias("previous_count"),
                (previous + F.sum("added")).alias("count"),
            )
            .filter(F.col("count").isNotNull())
        )


class WindowedTable(KeyedTable):
    """A table whose keys include `window_start`.

    Windows never expire, so a log partition that lags by days still updates the right rows. The
    base table is partitioned by day, and days without new records aren't rewritten.
    """

    def _open_base(
        self, spark: SparkSession, path: str, schema: str
    ) -> PartitionedTable:
        day = window_start(DAY_MS, "window_start")
        return PartitionedTable(spark, path, schema, day, sort_by="window_start")

    def _next_base(self, batch: int, pending: DataFrame) -> DataFrame:
        day = window_start(DAY_MS, "window_start")
        changed_days = broadcast_if_small(pending.select(day.alias("day")).distinct())
        start_ms, end_ms = changed_days.agg(
            F.min("day"), F.max("day") + (DAY_MS - 1)
        ).first()
        df = self.read(before=batch + 1).filter(
            F.col("window_start").between(start_ms, end_ms)
        )
        return df.join(changed_days, day == F.col("day"), "left_semi")


class WindowCountTable(CountTable, WindowedTable):
    """Counts per key and `window_start`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_schema: str,
        compact_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(
            spark, path, f"{key_schema}, window_start bigint", compact_every
        )

    def _added_by_scan(self, counts: DataFrame, batch: int) -> DataFrame:
        """Merge with the stored counts. For large tables, newer windows bypass the merge."""
        if is_small_table(self._size(before=batch)):
            return super()._added_by_scan(counts, batch)
        stored = self._stored(before=batch)
        start = F.col("window_start")
        max_start = F.lit(stored.agg(F.max(start)).first()[0])
        is_new = F.coalesce(start > max_start, F.lit(False))
        to_merge = stage(counts.filter(~is_new))
        merged = self._added_to(
            prefilter_by_keys(stored, to_merge.select(self.keys)), to_merge
        )
        return merged.unionByName(
            counts.filter(is_new).withColumn("previous_count", F.lit(0))
        )


class OpenWindowCounts(CountTable):
    """Counts per block, partition and window.

    Compaction evicts windows that started at least `lifetime_ms` behind their partition's
    clock.
    """

    releases_rows = True

    def __init__(
        self, spark: SparkSession, path: str, clock: PartitionClock, lifetime_ms: int
    ):
        super().__init__(
            spark, path, "record_key string, log_partition bigint, window_start bigint"
        )
        self._clock = clock
        self._lifetime_ms = lifetime_ms

    def _next_base(self, batch: int, pending: DataFrame) -> DataFrame:
        expires_ms = F.col("window_start") + self._lifetime_ms
        counts = self.read(before=batch + 1).withColumn("expires_ms", expires_ms)
        return self._clock.unexpired(counts, before=batch + 1)


class WordOccurrenceTable(WindowedTable):
    """Stores the occurrences of each word per window.

    Each occurrence is a separate row, so frequent words are spread across tasks. The table is
    append-only, so writes need no shuffle and reads need no merge.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "word string, window_start bigint, event_ms bigint, "
            "log_partition bigint, log_offset bigint, word_pos int"
        )
        super().__init__(spark, f"{path}/items", schema, ["word", "window_start"])

    def read(self, before: int | None = None) -> DataFrame:
        return self._stored(before).drop(BATCH_COLUMN)

    def extend(self, occurrences: DataFrame, batch: int) -> DataFrame:
        """Append a batch and return all occurrences for the affected keys, read back from files."""
        self.upsert(occurrences, batch)
        added = self.changed_in([batch])
        stored = self.read(before=batch)
        max_start_df = stored.filter(_build_window_filter(added)).agg(
            F.max("window_start")
        )
        if (max_start := max_start_df.first()[0]) is None:
            return added
        lookup_keys = stage(
            added.filter(F.col("window_start") <= max_start)
            .select(self.keys)
            .distinct()
        )
        existing = prefilter_by_keys(
            stored.filter(_build_window_filter(lookup_keys)), lookup_keys
        )
        return stage(existing).unionByName(added)


def _build_window_filter(df: DataFrame) -> Column:
    """Build a pushdown filter matching every `window_start` in `df`, and possibly others."""
    start = F.col("window_start")
    windows = df.select(start).distinct().limit(MAX_FILTER_WINDOWS + 1).collect()
    if len(windows) <= MAX_FILTER_WINDOWS:
        return reduce(or_, (start == row.window_start for row in windows), F.lit(False))
    return start.between(*df.agg(F.min(start), F.max(start)).first())
