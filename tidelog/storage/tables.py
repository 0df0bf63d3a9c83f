"""Tables versioned by batch number.

Reads accept an exclusive upper bound on the batch number, so a retried batch sees the same input
and a reader can get a consistent snapshot across several tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.broadcasts import prefilter_by_keys
from tidelog.storage.batches import BATCH_COLUMN, BatchFolders, BatchLog
from tidelog.storage.keyed_state import KeyedState
from tidelog.storage.outputs import create_empty_df
from tidelog.storage.scratch import stage

_PARTITION_COLUMN = "part"

COMPACTION_INTERVAL = 10

# To bound write amplification, a large table is compacted only when its pending changes reach this
# fraction of its size, or when it has too many batch folders to list.
_COMPACTION_RATIO = 0.5
_MAX_PENDING_BATCHES = 1_000

# Up to this size, a full table scan is cheaper than working out which rows a batch needs.
SMALL_TABLE_BYTES = 4 << 20

# A batch whose changes reach both this fraction of the table and this many bytes is a backlog batch.
# For these, a table scan is much cheaper than passing every key through the state store.
_BACKLOG_RATIO = 0.05
BACKLOG_BYTES = 1 << 20


def is_small_table(size: int) -> bool:
    """Return whether a table of `size` bytes is small enough for a full scan in each batch."""
    return size <= SMALL_TABLE_BYTES


class SnapshotTable:
    """A table that each batch fully overwrites."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._snapshots = BatchLog(spark, path, schema)
        self.folders = self._snapshots.folders

    def replace(self, df: DataFrame, batch: int) -> None:
        """Write a new snapshot, retaining the previous one for readers and batch retries."""
        self._snapshots.append(df, batch)
        previous_batch = self.folders.last(before=batch)
        self.folders.retire(lambda batch_id: batch_id < previous_batch)

    def read(self, before: int | None = None) -> DataFrame:
        return self._snapshots.read(self.folders.numbers(before)[-1:]).drop(
            BATCH_COLUMN
        )

    def size(self, batch: int) -> int:
        """Return an upper bound on the bytes scanned to read the table as of `batch`."""
        return self.folders.size(batch)


class PartitionedTable(SnapshotTable):
    """A table where each batch overwrites only the partitions it has rows for."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, part: Column, sort_by: str
    ):
        super().__init__(spark, path, schema)
        self._part = part
        self._sort_by = sort_by

    def replace(self, df: DataFrame, batch: int) -> None:
        output_df = df.select(
            *self._snapshots.schema.names, self._part.alias(_PARTITION_COLUMN)
        )
        writer = output_df.sortWithinPartitions(
            _PARTITION_COLUMN, self._sort_by
        ).write.partitionBy(_PARTITION_COLUMN)
        self.folders.write_once(batch, lambda folder: writer.parquet(folder.path))
        active_batches = {batch, *self._batch_of_parts(before=batch).values()}
        self.folders.retire(lambda batch_id: batch_id not in active_batches)

    def read(self, before: int | None = None) -> DataFrame:
        partition_batches = self._batch_of_parts(before)
        if not partition_batches:
            return create_empty_df(self._snapshots.spark, self._snapshots.schema)
        paths = [
            f"{self.folders.path(batch)}/{partition}"
            for partition, batch in partition_batches.items()
        ]
        return self._snapshots.spark.read.schema(self._snapshots.schema).parquet(*paths)

    def size(self, batch: int) -> int:
        return sum(map(self.folders.size, self.folders.numbers(before=batch + 1)))

    def _batch_of_parts(self, before: int | None) -> dict[str, int]:
        """Map each partition's folder name to the latest batch that wrote it."""
        return {
            partition: batch
            for batch in self.folders.numbers(before)
            for partition in self.folders.folder(batch).names(f"{_PARTITION_COLUMN}=")
        }


class KeyedTable:
    """A merge-on-read table that holds one row per key and supports upserts.

    Each batch writes only its changed rows, which reads merge with a base snapshot. Compaction
    writes a new base after at least `compact_every` batches, once enough data has changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = COMPACTION_INTERVAL,
    ):
        self.keys = list(keys)
        self._changes = BatchLog(spark, f"{path}/changes", schema)
        self._base = self._open_base(spark, f"{path}/base", schema)
        self._compact_every = compact_every

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Insert or replace rows. `df` must have at most one row per key."""
        self._changes.append(df, batch)
        base_batch, pending_batches = self._batches(before=batch + 1)
        if len(pending_batches) >= self._compact_every and self._is_worth_compacting(
            batch
        ):
            self._base.replace(
                self._next_base(batch, self._changes.read(pending_batches)), batch
            )
        else:
            base_batch = self._base.folders.last(before=base_batch)
        self._changes.folders.retire(lambda batch_id: batch_id <= base_batch)

    def changed_in(self, batches: Sequence[int]) -> DataFrame:
        """Return the rows upserted by the given recent batches."""
        return self._changes.read(batches).drop(BATCH_COLUMN)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key, optionally considering only batches prior to `before`.

        The base is only anti-joined to the changed keys, so it isn't shuffled while they are few.
        """
        base_batch, pending_batches = self._batches(before)
        changes = self._changes.read(pending_batches)
        latest_changes = (
            self._newest(changes)
            if len(pending_batches) > 1
            else changes.drop(BATCH_COLUMN)
        )
        if base_batch < 0:
            return latest_changes
        base = self._base.read(before=base_batch + 1)
        join_condition = [base[key].eqNullSafe(changes[key]) for key in self.keys]
        return base.join(changes, join_condition, "left_anti").unionByName(
            latest_changes
        )

    def _open_base(self, spark: SparkSession, path: str, schema: str) -> SnapshotTable:
        return SnapshotTable(spark, path, schema)

    def _next_base(self, batch: int, pending_changes: DataFrame) -> DataFrame:
        """Return the rows of the next base snapshot, given the changes since the last compaction."""
        return self.read(before=batch + 1)

    def _batches(self, before: int | None) -> tuple[int, list[int]]:
        """Return the batch that wrote the base (-1 if none) and the uncompacted batches after it."""
        base_batch = self._base.folders.last(before)
        return base_batch, [
            n for n in self._changes.folders.numbers(before) if n > base_batch
        ]

    def _is_worth_compacting(self, batch: int) -> bool:
        base_batch, pending_batches = self._batches(before=batch + 1)
        sizes = [*map(self._changes.folders.size, pending_batches)]
        if base_batch >= 0:
            sizes.append(self._base.folders.size(base_batch))
        # Until a base exists, a large initial batch is treated as the base.
        has_changed_enough = sum(sizes) - max(sizes) >= _COMPACTION_RATIO * max(sizes)
        has_too_many_batches = len(pending_batches) >= _MAX_PENDING_BATCHES
        return is_small_table(sum(sizes)) or has_changed_enough or has_too_many_batches

    def _stored(self, before: int | None) -> DataFrame:
        base_batch, pending_batches = self._batches(before)
        changes = self._changes.read(pending_batches)
        if base_batch < 0:
            return changes
        base = self._base.read(before=base_batch + 1)
        return changes.unionByName(base.withColumn(BATCH_COLUMN, F.lit(base_batch)))

    def _newest(self, row_versions: DataFrame) -> DataFrame:
        columns = self._changes.schema.names
        agg_exprs = [
            F.max_by(name, BATCH_COLUMN).alias(name)
            for name in columns
            if name not in self.keys
        ]
        return row_versions.groupBy(self.keys).agg(*agg_exprs).select(columns)


class StateTable(KeyedTable):
    """A keyed table optimized for per-batch key lookups.

    A small table is read in full. Once it grows, changes are also written to Spark's state store,
    which serves the lookups, so cost scales with batch size rather than table size.

    Backlog batches bypass the store and scan the table, whose size is at most a fixed multiple of
    their changes. The first smaller batch scans it once more and syncs the store.
    """

    # Whether compaction evicts rows. If so, the state store is rebuilt from each new base.
    releases_rows = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(spark, path, schema, keys, compact_every)
        self._spark, self._schema = spark, schema
        self._stores = BatchFolders(spark, f"{path}/_store")

    def upsert(self, df: DataFrame, batch: int) -> None:
        super().upsert(df, batch)
        table_bytes = self._size(before=batch + 1)
        changed_bytes = self._changes.folders.size(batch)
        if is_small_table(table_bytes) or changed_bytes >= max(
            BACKLOG_BYTES, _BACKLOG_RATIO * table_bytes
        ):
            return
        # Defer small changes to the next lookup to save a run of the state store query.
        if self._base.folders.has(batch) or self._is_store_behind(before=batch + 1):
            self._exchange(before=batch + 1)

    def read_for(self, lookup_keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the current rows for `lookup_keys` as a DataFrame that is cheap to re-read.

        The result may include other keys. Only the job that owns the table may call this.
        """
        if is_small_table(self._size(before)):
            # Coalesce a small table to one partition to merge its changes without a shuffle.
            return self._newest(self._stored(before).coalesce(1))
        if self._can_ask_store(before):
            return self._newest(self._ask_store(lookup_keys))
        return stage(
            self._newest(
                prefilter_by_keys(self._stored(before), lookup_keys.select(self.keys))
            )
        )

    def _size(self, before: int | None) -> int:
        base_batch, pending_batches = self._batches(before)
        base_bytes = self._base.size(base_batch) if base_batch >= 0 else 0
        return base_bytes + sum(map(self._changes.folders.size, pending_batches))

    def _can_ask_store(self, before: int | None) -> bool:
        next_batch = self._changes.last_batch() + 1
        # On a retry, the store may already contain the batch's changes.
        if is_small_table(self._size(before)) or (
            before is not None and before < next_batch
        ):
            return False
        return not self._is_store_behind(next_batch)

    def _ask_store(self, lookup_keys: DataFrame) -> DataFrame:
        last_batch = self._changes.last_batch()
        return self._exchange(last_batch + 1, lookup_keys).withColumn(
            BATCH_COLUMN, F.lit(last_batch)
        )

    def _is_store_behind(self, before: int) -> bool:
        """Return whether the store is missing too many changes to sync as part of a lookup."""
        unsynced_batches = self._unsent(self._store(before), before)
        return unsynced_batches is None or not is_small_table(
            sum(map(self._changes.folders.size, unsynced_batches))
        )

    def _exchange(self, before: int, lookup_keys: DataFrame | None = None) -> DataFrame:
        """Sync the state store and query it for `lookup_keys`."""
        self._stores.mark(self._generation(before))
        store = self._store(before)
        unsynced_batches = self._unsent(store, before)
        updates = (
            self._stored(before)
            if unsynced_batches is None
            else self._changes.read(unsynced_batches)
        )
        return store.exchange(updates, before - 1, lookup_keys)

    def _generation(self, before: int) -> int:
        return self._base.folders.last(before) + 1 if self.releases_rows else 0

    def _store(self, before: int) -> KeyedState:
        path = self._stores.path(self._generation(before))
        return KeyedState(self._spark, path, self._schema, self.keys)

    def _unsent(self, store: KeyedState, before: int) -> list[int] | None:
        """Return the batches not yet synced to the store, or None if it needs a full reload."""
        last_synced = store.sent_through()
        unsynced_batches = [
            batch
            for batch in self._changes.folders.numbers(before)
            if batch > last_synced
        ]
        return (
            unsynced_batches
            if last_synced >= 0 and len(unsynced_batches) == before - 1 - last_synced
            else None
        )
