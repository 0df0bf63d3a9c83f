"""Run batches of lookup requests, each for one key and an inclusive time range.

Requests have `request_id`, `lookup_key`, `from_ms` and `to_ms`. A hot key has both many requests
and many rows, so both lookups avoid joining a request to every row with its key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.columns import POSITION_COLUMNS, TIME_ORDER_COLUMNS
from tidelog.functions.times import MINUTE_MS, window_index
from tidelog.operators.broadcasts import MAX_BROADCAST_KEYS
from tidelog.operators.joins import asof_join
from tidelog.operators.running import RunningLast
from tidelog.operators.skew import skew_join

# A span at one level covers 2**_LEVEL_BITS spans of the level below; level 0 spans are single windows.
_LEVEL_BITS = 3


def lookup_window_counts(
    requests: DataFrame,
    counts: DataFrame,
    key_col: str,
    count_col: str,
    window_ms: int = MINUTE_MS,
) -> DataFrame:
    """For each request, aggregate the key's windows that start within the requested range.

    Adds `window_count`, `total_count`, `peak_count` and the earliest `peak_window_start`. Counts
    are pre-aggregated into aligned spans of increasing length, as in a segment tree. Each request
    then reads only a few spans per level, regardless of the length of its range.
    """
    window_idx = window_index(window_ms, "window_start")
    min_idx, max_idx = (
        counts.agg(F.min(window_idx), F.max(window_idx)).fillna(0).first()
    )
    levels = range(0, (max_idx - min_idx + 1).bit_length(), _LEVEL_BITS)
    shifts = F.explode(F.lit(list(levels))).alias("shift")

    peak = F.struct(
        F.col(count_col).alias("count"), (-F.col("window_start")).alias("earliness")
    )
    spans = (
        _prefilter_requested_keys(counts, key_col, requests)
        .select("*", shifts)
        .groupBy(
            F.col(key_col).alias("lookup_key"),
            "shift",
            _shift_right_floor(window_idx, "shift").alias("span"),
        )
        .agg(
            F.count("*").alias("windows"),
            F.sum(count_col).alias("total"),
            F.max(peak).alias("peak"),
        )
    )
    start_idx = window_index(window_ms, F.col("from_ms") + (window_ms - 1))
    ranges = requests.select(
        "request_id",
        "lookup_key",
        F.greatest(start_idx, F.lit(min_idx)).alias("start"),
        (F.least(window_index(window_ms, "to_ms"), F.lit(max_idx)) + 1).alias("end"),
        shifts,
    )
    join_keys = ["lookup_key", "shift", "span"]
    matched_spans = skew_join(
        _decompose_ranges(ranges), spans, join_keys, spread_by=["request_id"]
    )
    results = matched_spans.groupBy("request_id").agg(
        F.sum("windows").alias("window_count"),
        F.sum("total").alias("total_count"),
        F.max("peak")["count"].alias("peak_count"),
        (-F.max("peak")["earliness"]).alias("peak_window_start"),
    )
    return requests.join(results, "request_id", "left").fillna(
        0, ["window_count", "total_count", "peak_count"]
    )


def lookup_last_event(requests: DataFrame, events: DataFrame) -> DataFrame:
    """For each request, find the device's latest event by event time within the requested range.

    Adds `found`, and the event's `seen_ms`, `record_key` and `device_action`.
    """
    device_id = F.col("device_id")
    event_struct = F.struct(
        F.col("event_ms").alias("seen_ms"), "record_key", "device_action"
    )
    joined = asof_join(
        requests.withColumn("event_ms", F.col("to_ms") + 1),
        events.select(
            device_id.alias("lookup_key"),
            *TIME_ORDER_COLUMNS,
            event_struct.alias("_event")
        ),
        ["lookup_key"],
        ["event_ms"],
        [*POSITION_COLUMNS, "request_id"],
        _last=RunningLast(F.col("_event")),
    )
    event_in_range = F.when(F.col("_last.seen_ms") >= F.col("from_ms"), F.col("_last"))
    return joined.withColumn("_last", event_in_range).select(
        *requests.columns, F.col("_last").isNotNull().alias("found"), "_last.*"
    )


def prefilter_requested_events(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Prune events to the columns and a superset of the rows that `lookup_last_event` needs."""
    projected = events.select(
        *TIME_ORDER_COLUMNS, "device_id", "record_key", "device_action"
    )
    return _prefilter_requested_keys(projected, "device_id", requests)


def _prefilter_requested_keys(
    df: DataFrame, key_col: str, requests: DataFrame
) -> DataFrame:
    """Filter out unrequested keys at the scan if the requested keys are few enough to broadcast."""
    key_hashes = requests.select(F.xxhash64("lookup_key").alias("_hash")).distinct()
    if key_hashes.count() > MAX_BROADCAST_KEYS:
        return df
    return df.join(
        F.broadcast(key_hashes), F.xxhash64(key_col) == F.col("_hash"), "left_semi"
    )


def _decompose_ranges(ranges: DataFrame) -> DataFrame:
    """Return each level's spans within windows [`start`, `end`) not covered by a higher-level span."""
    shift = F.col("shift")
    parent_shift = F.col("shift") + _LEVEL_BITS
    start = _shift_right_ceil("start", shift)
    end = _shift_right_floor(F.col("end"), shift)
    parent_start = F.shiftleft(_shift_right_ceil("start", parent_shift), _LEVEL_BITS)
    parent_end = F.shiftleft(
        _shift_right_floor(F.col("end"), parent_shift), _LEVEL_BITS
    )
    leading = (start, F.least(parent_start, end))
    trailing = (F.greatest(parent_end, parent_start), end)
    request_cols = ("request_id", "lookup_key", "shift")
    return (
        ranges.select(
            *request_cols, F.stack(F.lit(2), *leading, *trailing).alias("start", "end")
        )
        .filter(F.col("start") < F.col("end"))
        .select(
            *request_cols,
            F.explode(F.sequence("start", F.col("end") - 1)).alias("span")
        )
    )


def _shift_right_floor(value: Column, shift: Column | str) -> Column:
    return F.call_function("shiftright", value, shift)


def _shift_right_ceil(value_col: str, shift: Column) -> Column:
    return -_shift_right_floor(-F.col(value_col), shift)
