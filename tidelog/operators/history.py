"""Compute point-in-time history: device and block activity as of each event's arrival."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.columns import ENVELOPE_COLUMNS, TIME_ORDER_COLUMNS
from tidelog.functions.times import MINUTE_MS, window_start
from tidelog.operators.documents import DOCUMENT_COLUMNS
from tidelog.operators.joins import asof_join, join_last_seen_asof
from tidelog.operators.lateness import with_max_prior_window
from tidelog.operators.running import (
    RunningMax,
    RunningLast,
    RunningAggregatePlan,
    RunningSum,
    with_running_aggregates,
)
from tidelog.operators.stamping import (
    update_history_fields,
    payload_last_seen,
    add_record_metadata,
)
from tidelog.storage.scratch import stage

# Columns required to compute history.
HISTORY_INPUT_COLUMNS = (*TIME_ORDER_COLUMNS, "record_key", "device_id", "history")

# Columns required for enrichment. The document's timestamp and meta are overwritten without being read.
ENRICHMENT_INPUT_COLUMNS = (
    *ENVELOPE_COLUMNS,
    "event_ms",
    "device_id",
    "device_action",
    "payload_count",
    "history",
)

# Fields of an enriched document's `history` struct.
HISTORY_FIELDS = ("device_count", "block_count", "last_seen_ms", "window_start")

NEVER_EXPIRE = 2**62


@dataclass(frozen=True)
class CounterWindows:
    """Size and retention of the tumbling windows used to count events.

    A window expires once its partition has an event in a window that starts `retention_ms` or more
    after it. Retention defaults to the window size, so only the latest window is open.
    """

    window_ms: int = MINUTE_MS
    retention_ms: int | None = None

    def __post_init__(self) -> None:
        if self.retention_ms is not None and self.retention_ms < self.window_ms:
            raise ValueError("retention must be at least the window size")

    @property
    def lifetime_ms(self) -> int:
        """Time from window start to expiry: the retention, rounded up to whole windows."""
        return (
            -(-(self.retention_ms or self.window_ms) // self.window_ms) * self.window_ms
        )

    def settings(self) -> dict[str, int]:
        return {
            "window_ms": self.window_ms,
            "retention_ms": self.retention_ms or self.window_ms,
        }

    def start(self, time_ms: Column | str = "event_ms") -> Column:
        return window_start(self.window_ms, time_ms)

    def is_expired(self, max_time_col: str) -> Column:
        """Check whether `window_start` has expired, given the partition's nullable max event time."""
        age = self.start(max_time_col) - F.col("window_start")
        return F.coalesce(age >= (self.retention_ms or self.window_ms), F.lit(False))


@dataclass(frozen=True)
class PriorHistory:
    """State carried over from previous batches. All tables have `log_partition` and `value`."""

    newest_ms: DataFrame | None = None
    device_counts: DataFrame | None = None
    block_counts: DataFrame | None = None
    last_seen_ms: DataFrame | None = None


def with_history(
    events: DataFrame,
    windows: CounterWindows = CounterWindows(),
    prior_state: PriorHistory = PriorHistory(),
) -> DataFrame:
    """Add history columns computed over the earlier offsets in each event's partition.

    - `window_start`, and `newest_window_start` among the earlier events;
    - `expired`: whether the event's window had expired when it arrived;
    - `full_device_count`, `full_block_count`: number of earlier events in the window with the same
      device ID or record key, respectively;
    - `device_count`, `block_count`: the same counts, but 0 if expired;
    - `previous_ms`: time of the device's previous event in arrival order, null for its first event;
    - `last_seen_ms`: `previous_ms`, falling back to the value in the document.
    """
    aggregated = _with_history_aggregates(
        events.withColumn("window_start", windows.start()), prior_state
    )
    is_expired = windows.is_expired("newest_ms")
    device_count = F.col("full_device_count").cast("int")
    block_count = F.col("full_block_count").cast("int")
    return aggregated.withColumns(
        {
            "newest_window_start": windows.start("newest_ms"),
            "expired": is_expired,
            "device_count": F.when(is_expired, 0).otherwise(device_count),
            "block_count": F.when(is_expired, 0).otherwise(block_count),
            "full_device_count": device_count,
            "full_block_count": block_count,
            "last_seen_ms": F.coalesce("previous_ms", payload_last_seen()),
        }
    ).drop("newest_ms")


def _with_history_aggregates(events: DataFrame, prior_state: PriorHistory) -> DataFrame:
    """Add `newest_ms` (a time in the partition's latest window), both full counts and `previous_ms`.

    If every partition fits in one task, all four aggregates share a single shuffle. Slicing the
    partitions would propagate every device's state through every slice, so larger inputs are
    instead shuffled twice, by block and by device, and only hot keys are sliced.
    """
    event_time = F.col("event_ms")
    one = F.lit(1)
    order_cols = ["log_offset"]
    partition_plan = RunningAggregatePlan(
        events,
        ["log_partition"],
        order_cols,
        newest_ms=RunningMax(event_time, start=prior_state.newest_ms),
        full_device_count=RunningSum(
            one, ("device_id", "window_start"), prior_state.device_counts
        ),
        full_block_count=RunningSum(
            one, ("record_key", "window_start"), prior_state.block_counts
        ),
        previous_ms=RunningLast(event_time, ("device_id",), prior_state.last_seen_ms),
    )
    if not partition_plan.has_hot_groups:
        return partition_plan.over(events)

    block_plan = RunningAggregatePlan(
        events,
        ["record_key", "window_start", "log_partition"],
        order_cols,
        full_block_count=RunningSum(one, start=prior_state.block_counts),
    )
    device_plan = RunningAggregatePlan(
        events,
        ["device_id", "log_partition"],
        order_cols,
        full_device_count=RunningSum(one, ("window_start",), prior_state.device_counts),
        previous_ms=RunningLast(event_time, start=prior_state.last_seen_ms),
    )
    with_max_window = with_max_prior_window(events, "newest_ms", prior_state.newest_ms)
    return device_plan.over(block_plan.over(with_max_window))


def with_warm_start(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Backfill `last_seen_ms` for first-seen events with an as-of join to a last-seen changelog.

    `seen_source` records where each value came from: 'log', 'table' or 'document'.
    """
    is_first = F.col("previous_ms").isNull()
    source = F.when(F.col("matched"), "table").otherwise("document")
    first_events = join_last_seen_asof(history.filter(is_first), updates).withColumn(
        "seen_source", source
    )
    later_events = history.filter(~is_first).withColumn("seen_source", F.lit("log"))
    return later_events.unionByName(first_events.drop("matched"))


def with_global_history(events: DataFrame, window_ms: int = MINUTE_MS) -> DataFrame:
    """Add `window_start`, both counts and `last_seen_ms` in event-time order across all partitions.

    Devices that move between partitions have a single history, late events are ordered by event
    time, and windows never expire.
    """
    by_block = with_running_aggregates(
        events.withColumn("window_start", window_start(window_ms)),
        ["record_key", "window_start"],
        TIME_ORDER_COLUMNS,
        block_count=RunningSum(F.lit(1)),
    )
    by_device = with_running_aggregates(
        stage(by_block),
        ["device_id"],
        TIME_ORDER_COLUMNS,
        device_count=RunningSum(F.lit(1), per=("window_start",)),
        previous_ms=RunningLast(F.col("event_ms")),
    )
    return by_device.withColumns(
        {
            "device_count": F.col("device_count").cast("int"),
            "block_count": F.col("block_count").cast("int"),
            "last_seen_ms": F.coalesce("previous_ms", payload_last_seen()),
        }
    )


def with_table_history(
    df: DataFrame,
    actor_col: str,
    group_col: str,
    order_cols: Sequence[str],
    row_id_col: str,
    window_ms: int,
) -> DataFrame:
    """Compute history for any table with `event_ms`, treating actors as devices and groups as blocks.

    Adds `window_start`, `actor_count`, `group_count` and `last_seen_ms`. Rows tied on `order_cols`
    are excluded from each other's history; the unique `row_id_col` only allows tied rows to be
    split across slices.
    """
    windowed = df.withColumn("window_start", window_start(window_ms))

    def select_events(key_col: str) -> DataFrame:
        seen_ms = F.col("event_ms").alias("_seen_ms")
        return windowed.select(
            key_col,
            "window_start",
            *order_cols,
            row_id_col,
            seen_ms,
            F.lit(1).alias("_one")
        )

    by_group = asof_join(
        windowed,
        select_events(group_col),
        [group_col, "window_start"],
        order_cols,
        [row_id_col],
        group_count=RunningSum(F.col("_one")),
    )
    by_actor = asof_join(
        stage(by_group),
        select_events(actor_col),
        [actor_col],
        order_cols,
        [row_id_col],
        actor_count=RunningSum(F.col("_one"), per=("window_start",)),
        last_seen_ms=RunningMax(F.col("_seen_ms")),
    )
    return by_actor.fillna({"last_seen_ms": 0})


def as_enriched_documents(
    history: DataFrame, extra_labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Build timestamped documents with the history columns in `history` and lineage in `meta`."""
    return (
        add_record_metadata(history, extra_labels=extra_labels)
        .withColumn(
            "history",
            update_history_fields(**{name: F.col(name) for name in HISTORY_FIELDS}),
        )
        .select(*ENVELOPE_COLUMNS, *DOCUMENT_COLUMNS)
    )


def flatten_enriched(documents: DataFrame) -> DataFrame:
    """Flatten `history` into top-level columns and expose the document timestamp as `event_ms`."""
    with_event_time = documents.withColumn("event_ms", F.col("payload_ms"))
    return with_event_time.select("*", "history.*").drop("history", "payload_ms")
