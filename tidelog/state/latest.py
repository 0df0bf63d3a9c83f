"""Tables materialized from a changelog."""

from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.columns import POSITION_COLUMNS, TIME_ORDER_COLUMNS
from tidelog.execution import cached, run_concurrently
from tidelog.operators.broadcasts import prefilter_by_keys
from tidelog.operators.latest import (
    PARTITION_KEY,
    get_latest_by_offset,
    get_latest_by_key,
)
from tidelog.storage.batches import BATCH_COLUMN
from tidelog.storage.folders import Folder
from tidelog.storage.keyed_state import KeyedState
from tidelog.storage.tables import (
    COMPACTION_INTERVAL,
    KeyedTable,
    StateTable,
    is_small_table,
)

UPDATE_SCHEMA = "log_partition bigint, record_key string, log_offset bigint, event_ms bigint, is_delete boolean"
_VALUE_SCHEMA = "device_id string, device_action string, payload_count bigint"
_KEY = ["record_key"]

UPDATE_COLUMNS = ("log_partition", "record_key", "log_offset", "event_ms", "is_delete")
VALUE_COLUMNS = ("device_id", "device_action", "payload_count")


class LatestValueTable(KeyedTable):
    """Stores the latest update by offset for each partition and key."""

    def __init__(
        self, spark: SparkSession, path: str, compact_every: int = COMPACTION_INTERVAL
    ):
        schema = f"{UPDATE_SCHEMA}, {_VALUE_SCHEMA}"
        super().__init__(spark, path, schema, PARTITION_KEY, compact_every)

    def apply(self, updates: DataFrame, batch: int) -> None:
        """Atomically apply a batch of inserts, updates and deletes."""
        self.upsert(
            get_latest_by_offset(updates.select(*UPDATE_COLUMNS, *VALUE_COLUMNS)), batch
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, excluding tombstones. Compaction keeps only these rows."""
        return super().read(before).filter(~F.col("is_delete"))


class LastSeenSnapshot:
    """A static table of `device_id` and `seen_ms`, loaded once into the state store if large."""

    def __init__(self, spark: SparkSession, path: str, state_path: str):
        schema = "device_id string, seen_ms bigint"
        self._rows = spark.read.schema(schema).parquet(path)
        self._is_small = is_small_table(Folder(spark, path).size())
        # A job restarted with a different snapshot must not reuse this snapshot's state.
        snapshot_id = uuid5(NAMESPACE_URL, " ".join(sorted(self._rows.inputFiles())))
        self._store = KeyedState(
            spark, f"{state_path}/{snapshot_id}", schema, ["device_id"]
        )

    def read_for(self, lookups: DataFrame) -> DataFrame:
        """Return the rows for the devices in `lookups`. May include other devices."""
        if self._is_small:
            return self._rows
        pending = self._rows.limit(0) if self._store.sent_through() == 0 else self._rows
        return self._store.exchange(
            pending.withColumn(BATCH_COLUMN, F.lit(0)), 0, lookups
        )


class VersionedTable:
    """Version history per key, by event time. Nothing expires, as events can be arbitrarily late.

    Most events need only the latest version, which is looked up by key. The rest scan the
    versions that were current at or after the earliest of their event times.
    """

    def __init__(
        self, spark: SparkSession, path: str, compact_every: int = COMPACTION_INTERVAL
    ):
        self._spark = spark
        self.newest = StateTable(
            spark, f"{path}/newest", UPDATE_SCHEMA, _KEY, compact_every
        )
        self._versions = _Versions(spark, f"{path}/versions", compact_every)

    def add(self, updates: DataFrame, batch: int) -> None:
        """Store a batch's cached updates, including out-of-order ones."""
        stored = self.newest.read_for(updates, before=batch).join(
            updates, _KEY, "left_semi"
        )
        with cached(
            stored.unionByName(updates.select(*UPDATE_COLUMNS)), fill=False
        ) as candidates:
            replaced_by_ms = F.lit(candidates.agg(F.max("event_ms")).first()[0]).cast(
                "bigint"
            )
            versions = candidates.withColumn("replaced_by_ms", replaced_by_ms)
            run_concurrently(
                self._spark,
                lambda: self._versions.upsert(versions, batch),
                lambda: self.newest.upsert(
                    get_latest_by_key(candidates, _KEY, TIME_ORDER_COLUMNS), batch
                ),
            )

    def versions_for(self, lookups: DataFrame, before: int | None = None) -> DataFrame:
        """Return the last version of each lookup's `record_key` before its `event_ms`.

        The result may also include other versions and duplicates.
        """
        latest = self.newest.read_for(lookups, before)
        earliest_lookups = lookups.groupBy(_KEY).agg(
            F.min("event_ms").alias("wanted_ms")
        )
        late_lookups = earliest_lookups.join(latest, _KEY).filter(
            F.col("wanted_ms") <= F.col("event_ms")
        )
        min_lookup_ms = late_lookups.agg(F.min("wanted_ms")).first()[0]
        if min_lookup_ms is None:
            return latest
        history = prefilter_by_keys(
            self._versions.current_since(min_lookup_ms, before),
            late_lookups.select(_KEY),
        )
        return latest.unionByName(history)


class _Versions(KeyedTable):
    """Version history. For superseded versions, `replaced_by_ms` is an upper bound on validity."""

    def __init__(self, spark: SparkSession, path: str, compact_every: int):
        schema = f"{UPDATE_SCHEMA}, replaced_by_ms bigint"
        super().__init__(spark, path, schema, POSITION_COLUMNS, compact_every)

    def current_since(self, time_ms: int, before: int | None) -> DataFrame:
        recent = self._stored(before).filter(F.col("replaced_by_ms") >= time_ms)
        return recent.select(*UPDATE_COLUMNS)

    def _next_base(self, batch: int, pending: DataFrame) -> DataFrame:
        """Sort the compacted rows so that scans can skip pages of long-superseded versions."""
        return super()._next_base(batch, pending).sortWithinPartitions("replaced_by_ms")
