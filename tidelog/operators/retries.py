"""Deduplicate retries: records that repeat an earlier key, timestamp and value within a partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.operators.running import RunningMax, RunningSum, with_running_aggregates


def with_fingerprint(log: DataFrame) -> DataFrame:
    """Add `event_ms` and a SHA-256 `fingerprint` of the timestamp, key and raw value."""
    key = F.col("record_key").cast("binary")
    value = F.col("record_value")
    # Length prefixes distinguish null from empty and make the key/value boundary unambiguous.
    lengths = (F.coalesce(F.length(part), F.lit(-1)) for part in (key, value))
    header = F.concat_ws(":", F.unix_micros("record_ts"), *lengths, F.lit(""))
    hash_input = F.concat(
        header.cast("binary"), *(F.coalesce(part, F.lit(b"")) for part in (key, value))
    )
    return log.withColumns(
        {
            "event_ms": F.unix_millis("record_ts"),
            "fingerprint": F.unhex(F.sha2(hash_input, 256)),
        }
    )


def deduplicate_retries(
    records: DataFrame,
    retention_ms: int,
    prior_max_times: DataFrame | None = None,
    seen_fingerprints: DataFrame | None = None,
) -> DataFrame:
    """Remove duplicates caused by retries from fingerprinted records.

    A record at least `retention_ms` behind its partition's max event time is kept with `unchecked`
    set, since the original's fingerprint may have been evicted. Prior state comes from
    `prior_max_times` (each partition's max event time as `value`) and `seen_fingerprints`
    (partition and fingerprint pairs).
    """
    prior_counts = (
        None
        if seen_fingerprints is None
        else seen_fingerprints.withColumn("value", F.lit(1))
    )
    aggregated = with_running_aggregates(
        records,
        ["log_partition"],
        ["log_offset"],
        _newest_ms=RunningMax(F.col("event_ms"), start=prior_max_times),
        _copies=RunningSum(F.lit(1), ("fingerprint",), prior_counts),
    )
    is_past_retention = F.coalesce(
        F.col("_newest_ms") - F.col("event_ms") >= retention_ms, F.lit(False)
    )
    return (
        aggregated.withColumn("unchecked", is_past_retention)
        .filter(F.col("unchecked") | (F.col("_copies") == 0))
        .drop("_newest_ms", "_copies")
    )
