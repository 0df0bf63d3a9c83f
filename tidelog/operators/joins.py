"""Join events to time-varying tables and to window counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.columns import POSITION_COLUMNS, TIME_ORDER_COLUMNS
from tidelog.functions.times import MINUTE_MS, window_start
from tidelog.operators.running import (
    RunningLast,
    RunningAggregate,
    RunningSum,
    with_running_aggregates,
)
from tidelog.operators.skew import skew_join
from tidelog.operators.stamping import payload_last_seen, with_count_label


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_cols: Sequence[str],
    tiebreak_cols: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """For each left row, aggregate the right rows with the same key and a strictly earlier time.

    `tiebreak_cols` order rows with equal times within one side, and only need to exist on that
    side. The aggregates must read columns that exist only in `right`. Both sides are unioned and
    processed in one ordered pass, so the cost is linear even for a key with many rows on each.
    """
    combined = left.withColumn("_is_right", F.lit(False)).unionByName(
        right.withColumn("_is_right", F.lit(True)), allowMissingColumns=True
    )
    aggregated = with_running_aggregates(
        combined, keys, [*time_cols, "_is_right", *tiebreak_cols], **aggregates
    )
    return aggregated.filter(~F.col("_is_right")).select(*left.columns, *aggregates)


def join_last_seen_asof(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Add `matched` and `last_seen_ms` from the device's table entry just before each event.

    `updates` is the table's changelog. A delete removes the entry.
    """
    entries = updates.select(
        F.col("record_key").alias("device_id"),
        *TIME_ORDER_COLUMNS,
        F.struct(F.when(~F.col("is_delete"), F.col("event_ms")).alias("seen_ms")).alias(
            "_entry"
        ),
    )
    joined = asof_join(
        events,
        entries,
        ["device_id"],
        ["event_ms"],
        POSITION_COLUMNS,
        _found=RunningLast(F.col("_entry")),
    )
    return _with_match_columns(joined, "_found.seen_ms").drop("_found")


def join_last_seen(events: DataFrame, last_seen: DataFrame) -> DataFrame:
    """Add `matched` and `last_seen_ms` from a lookup table with one `seen_ms` per `device_id`."""
    lookup = last_seen.select("device_id", F.col("seen_ms").alias("_seen_ms"))
    joined = skew_join(events, lookup, ["device_id"], POSITION_COLUMNS, "left")
    return _with_match_columns(joined, "_seen_ms").drop("_seen_ms")


def _with_match_columns(joined: DataFrame, seen_ms_col: str) -> DataFrame:
    return joined.withColumns(
        {
            "matched": F.col(seen_ms_col).isNotNull(),
            "last_seen_ms": F.coalesce(seen_ms_col, payload_last_seen()),
        }
    )


def join_final_window_count(events: DataFrame, window_ms: int = MINUTE_MS) -> DataFrame:
    """Add the total count for each event's key and window, as both a column and a label."""
    keys = ["record_key", "window_start"]
    windowed = events.withColumn("window_start", window_start(window_ms))
    counts = windowed.groupBy(keys).agg(F.count("*").alias("count_in_window"))
    return with_count_label(skew_join(windowed, counts, keys, POSITION_COLUMNS))


def join_running_window_count(
    events: DataFrame, prior_counts: DataFrame | None = None
) -> DataFrame:
    """Add a running count per partition, key and `window_start`, as both a column and a label.

    Events are counted in offset order. `prior_counts` has those three columns and the number of
    previous events as `value`.
    """
    counted = with_running_aggregates(
        events,
        ["record_key", "window_start", "log_partition"],
        ["log_offset"],
        count_in_window=RunningSum(F.lit(1), start=prior_counts),
    )
    return with_count_label(
        counted.withColumn("count_in_window", F.col("count_in_window") + 1)
    )


def with_trailing_count(
    events: DataFrame, key_col: str, lookback_ms: int, output_col: str
) -> DataFrame:
    """Add a rolling count of events with the same key in the `lookback_ms` before each event.

    Events with equal timestamps don't count each other. Each event emits a +1 delta at its own
    time and a -1 delta `lookback_ms` later, which avoids a pairwise self-join.
    """
    increment = ("event_ms", F.lit(1))
    decrement = (F.col("event_ms") + lookback_ms, F.lit(-1))
    deltas = events.select(
        key_col,
        *POSITION_COLUMNS,
        F.stack(F.lit(2), *increment, *decrement).alias("event_ms", "_change"),
    )
    aggregates = {output_col: RunningSum(F.col("_change"))}
    return asof_join(
        events, deltas, [key_col], ["event_ms"], POSITION_COLUMNS, **aggregates
    )
