"""Detect late records that arrive after their window has closed.

Each partition tracks its own stream time (the maximum event time seen so far), updated with every
record. Spark's watermark is global and advances once per batch, so the records it drops depend on
batch boundaries. Per-partition stream time is independent of batching.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.columns import TIME_ORDER_COLUMNS
from tidelog.functions.barriers import pushdown_barrier
from tidelog.functions.times import DAY_MS, window_start
from tidelog.operators.broadcasts import collect_if_small
from tidelog.operators.running import RunningMax, with_running_aggregates
from tidelog.operators.skew import skew_join, with_bucket_index

_PARTITION_WINDOW_KEYS = ["log_partition", "window_start"]
_ARRIVALS_PER_TASK = 2_000_000


def resolve_grace_ms(window_ms: int, grace_ms: int | None = None) -> int:
    """Return `grace_ms`, defaulting to a grace period that closes a window 24 hours after its start."""
    if grace_ms is None:
        return max(DAY_MS - window_ms, 0)
    if grace_ms < 0:
        raise ValueError(f"a grace period can't be negative: {grace_ms}")
    return grace_ms


def with_late_flag(
    records: DataFrame,
    window_ms: int,
    grace_ms: int | None = None,
    stream_time: DataFrame | None = None,
) -> DataFrame:
    """Add `window_start` and `overdue`, set if stream time had reached the window end plus grace.

    `stream_time` summarizes prior records: each partition's last `log_offset` and max `event_ms`.
    Only the offset at which each window closed is computed, which avoids shuffling the records.
    """
    arrivals = records.select(*TIME_ORDER_COLUMNS)
    if stream_time is not None:
        arrivals = arrivals.unionByName(stream_time.select(*TIME_ORDER_COLUMNS))
    close_offsets = _find_window_close_offsets(
        arrivals, window_ms, window_ms + resolve_grace_ms(window_ms, grace_ms)
    )
    windowed = records.withColumn("window_start", window_start(window_ms))
    keys = _PARTITION_WINDOW_KEYS
    if (collected_offsets := collect_if_small(close_offsets)) is not None:
        joined = windowed.join(F.broadcast(collected_offsets), keys, "left")
    else:
        joined = skew_join(windowed, close_offsets, keys, ["log_offset"], "left")
    is_late = F.coalesce(F.col("log_offset") > F.col("closed_at"), F.lit(False))
    return joined.withColumn("overdue", is_late).drop("closed_at")


def with_max_prior_window(
    records: DataFrame, output_col: str, prior_state: DataFrame | None = None
) -> DataFrame:
    """Add the maximum `window_start` over the earlier offsets in each record's partition.

    `prior_state` holds each partition's initial `value`. Only the offsets at which the maximum
    increases are computed. If there are few enough to broadcast, the records aren't shuffled.
    """
    # Coalesce into large tasks so each window yields few partial aggregates before the shuffle.
    arrivals = records.select(*_PARTITION_WINDOW_KEYS, "log_offset")
    arrivals = arrivals.coalesce(arrivals.count() // _ARRIVALS_PER_TASK + 1)
    start_offsets = arrivals.groupBy(_PARTITION_WINDOW_KEYS).agg(
        (F.min("log_offset") + 1).alias("from_offset")
    )
    if prior_state is not None:
        start_offsets = start_offsets.union(
            prior_state.select("log_partition", "value", F.lit(-(2**63)))
        )
    by_offset = Window.partitionBy("log_partition").orderBy("from_offset")
    is_new_max = F.col("window_start") == F.max("window_start").over(by_offset)
    change_points = collect_if_small(
        start_offsets.withColumn("is_rise", is_new_max).filter("is_rise")
    )
    if change_points is None:
        aggregates = {output_col: RunningMax(F.col("window_start"), start=prior_state)}
        return with_running_aggregates(
            records, ["log_partition"], ["log_offset"], **aggregates
        )

    sorted_points = F.sort_array(
        F.collect_list(F.struct("from_offset", "window_start"))
    )
    boundaries = change_points.groupBy("log_partition").agg(
        sorted_points["from_offset"].alias("_offsets"),
        sorted_points["window_start"].alias("_windows"),
    )
    joined = records.join(F.broadcast(boundaries), "log_partition")
    bucketed = with_bucket_index(
        joined, "_step", "_offsets", F.col("log_offset"), change_points.count()
    )
    max_window = pushdown_barrier(F.get("_windows", F.col("_step") - 1))
    return bucketed.select(*records.columns, max_window.alias(output_col))


def drop_late_records(
    records: DataFrame,
    window_ms: int,
    grace_ms: int | None = None,
    stream_time: DataFrame | None = None,
) -> DataFrame:
    """Add `window_start` and drop records that arrived after their window closed."""
    flagged = with_late_flag(records, window_ms, grace_ms, stream_time)
    return flagged.filter(~F.col("overdue")).drop("overdue")


def _find_window_close_offsets(
    arrivals: DataFrame, window_ms: int, lifetime_ms: int
) -> DataFrame:
    """Return the `closed_at` offset for each partition and window that received late records."""
    offset_ranges = arrivals.groupBy(
        "log_partition",
        window_start(window_ms).alias("own_window"),
        window_start(window_ms, F.col("event_ms") - lifetime_ms).alias(
            "newest_closed_window"
        ),
    ).agg(
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
    )

    # A record that closes a window also closes all earlier ones. There are only a few rows per window.
    window_offsets = offset_ranges.select(
        "log_partition",
        F.stack(
            F.lit(2),
            *("newest_closed_window", "first_offset", F.lit(None)),
            *("own_window", F.lit(None), "last_offset"),
        ).alias("window_start", "closing_offset", "last_offset"),
    )
    by_window_desc = Window.partitionBy("log_partition").orderBy(F.desc("window_start"))
    return (
        window_offsets.withColumn(
            "closed_at", F.min("closing_offset").over(by_window_desc)
        )
        .filter(F.col("last_offset") > F.col("closed_at"))
        .select("log_partition", "window_start", "closed_at")
        .distinct()
    )
