"""Stateless, per-record document transformations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions.labels import labels, with_label
from tidelog.functions.times import MINUTE_MS, window_start

COUNT_LABEL = "countInTimeWindow"
LINEAGE_LABELS = ("partition", "offset", "topic")


def payload_last_seen() -> Column:
    """Return the last-seen time set by the producer, or 0 if it is missing."""
    return F.coalesce(F.col("history.last_seen_ms"), F.lit(0))


def update_history_fields(**fields: Column) -> Column:
    """Return `history` with the given fields replaced. A null struct defaults to all zeros."""
    default_history = F.struct(
        F.lit(0).alias("device_count"),
        F.lit(0).alias("block_count"),
        F.lit(0).cast("bigint").alias("last_seen_ms"),
        F.lit(0).cast("bigint").alias("window_start"),
    )
    history = F.coalesce("history", default_history)
    for name, value in fields.items():
        history = history.withField(name, value)
    return history


def build_lineage_meta(extra_labels: Mapping[str, str] | None = None) -> Column:
    """Build `meta` from the source topic, partition and offset, followed by any constant labels."""
    if conflicts := set(LINEAGE_LABELS).intersection(extra_labels or ()):
        raise ValueError(
            f"these labels are set from each record's position: {sorted(conflicts)}"
        )
    return labels(
        topic=F.col("topic"),
        partition=F.col("log_partition"),
        offset=F.col("log_offset"),
        **{name: F.lit(value) for name, value in (extra_labels or {}).items()},
    )


def restore_source_position(documents_df: DataFrame) -> DataFrame:
    """Restore `topic`, `log_partition` and `log_offset` from the lineage labels in `meta`."""
    meta = F.col("meta")
    return documents_df.withColumns(
        {
            "topic": meta["topic"],
            "log_partition": meta["partition"].cast("bigint"),
            "log_offset": meta["offset"].cast("bigint"),
        }
    )


def add_record_metadata(
    documents_df: DataFrame,
    window_ms: int = MINUTE_MS,
    extra_labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite each document's timestamp, window start and `meta` using its source record."""
    return documents_df.withColumns(
        {
            "payload_ms": F.col("event_ms"),
            "history": update_history_fields(window_start=window_start(window_ms)),
            "meta": build_lineage_meta(extra_labels),
        }
    )


def rekey_by_device(documents_df: DataFrame) -> DataFrame:
    """Rekey by device ID, setting `payload_ms` to record time and `meta` to partition and offset."""
    return documents_df.withColumns(
        {
            "record_key": F.col("device_id"),
            "payload_ms": F.col("event_ms"),
            "meta": labels(
                partition=F.col("log_partition"), offset=F.col("log_offset")
            ),
        }
    )


def with_count_label(events_df: DataFrame) -> DataFrame:
    """Copy `count_in_window` into each event's `meta`."""
    meta = with_label(F.col("meta"), COUNT_LABEL, F.col("count_in_window"))
    return events_df.withColumn("meta", meta)
