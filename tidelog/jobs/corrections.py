"""Maintain a history table in event-time order, correcting it for arbitrarily late events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.columns import POSITION_COLUMNS
from tidelog.functions.times import MINUTE_MS, window_start
from tidelog.jobs.increments import run_increment
from tidelog.operators.broadcasts import prefilter_by_keys, exclude_by_keys
from tidelog.operators.history import HISTORY_INPUT_COLUMNS, with_global_history
from tidelog.operators.stamping import payload_last_seen
from tidelog.operators.validation import validate_events, prune_columns
from tidelog.sources.logs import read_log
from tidelog.state.settings import save_or_validate_settings
from tidelog.storage.batches import BatchLog
from tidelog.storage.scratch import stage
from tidelog.storage.tables import KeyedTable

_EVENT_SCHEMA = "log_partition bigint, log_offset bigint, record_key string, device_id string, event_ms bigint"
_CORRECTED_COLUMN_TYPES = {
    "device_count": "int",
    "block_count": "int",
    "last_seen_ms": "bigint",
}


def correct_history(
    spark: SparkSession,
    source: str,
    output: str,
    window_ms: int = MINUTE_MS,
    *,
    until: DataFrame | None = None,
) -> DataFrame:
    """Upsert unread events into the event-time-ordered history in `output/history`.

    A late event is inserted at its event time, which changes the counts and last-seen times of
    later stored events. Each affected row is updated and appended to `output/corrections` with its
    old and new values. Returns this run's corrections. Processed records are not read again, and
    only stored rows that share a device, or a block and window, with a new event are shuffled.
    """
    save_or_validate_settings(spark, output, job="correct_history", window_ms=window_ms)
    history_table = open_history_table(spark, output)
    correction_log = open_correction_log(spark, output)

    def process_batch(events_df: DataFrame, batch_id: int) -> None:
        changed_df = stage(
            _compute_changed_rows(
                history_table.read(before=batch_id), events_df, window_ms
            )
        )
        correction_log.append(
            changed_df.filter(F.col("previous_device_count").isNotNull()), batch_id
        )
        history_table.upsert(changed_df, batch_id)

    def validate(records_df: DataFrame) -> DataFrame:
        return prune_columns(validate_events(records_df), *HISTORY_INPUT_COLUMNS)

    return correction_log.read(
        run_increment(read_log(spark, source), output, validate, process_batch, until)
    )


def open_history_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open the history table of all ingested events. `was_seen` is false for a device's first."""
    value_fields = ", ".join(
        f"{name} {dtype}" for name, dtype in _CORRECTED_COLUMN_TYPES.items()
    )
    schema = f"{_EVENT_SCHEMA}, window_start bigint, {value_fields}, was_seen boolean"
    return KeyedTable(spark, f"{output}/history", schema, POSITION_COLUMNS)


def open_correction_log(spark: SparkSession, output: str) -> BatchLog:
    """Open the log of corrections from all runs."""
    value_fields = (
        f"previous_{name} {dtype}, {name} {dtype}"
        for name, dtype in _CORRECTED_COLUMN_TYPES.items()
    )
    return BatchLog(
        spark, f"{output}/corrections", ", ".join([_EVENT_SCHEMA, *value_fields])
    )


def _compute_changed_rows(
    stored_df: DataFrame, events_df: DataFrame, window_ms: int
) -> DataFrame:
    """Return the new events with their history, plus the stored rows whose history they change."""
    new_df = events_df.select(
        *stored_df.columns[:5],
        window_start(window_ms).alias("window_start"),
        payload_last_seen().alias("previous_last_seen_ms"),
    )
    affected_df = _find_affected_rows(stored_df, new_df).withColumnsRenamed(
        {name: f"previous_{name}" for name in _CORRECTED_COLUMN_TYPES}
    )
    combined_df = stage(new_df.unionByName(affected_df, allowMissingColumns=True))
    fallback = F.struct(F.col("previous_last_seen_ms").alias("last_seen_ms"))
    recomputed_df = with_global_history(
        combined_df.withColumn("history", fallback), window_ms
    )

    # A row selected by block may be missing the other rows for its device, and vice versa. Its
    # recomputed value is then too low and its stored value is still correct, so take the greater.
    seen_ms = F.greatest(
        "previous_ms", F.when(F.col("was_seen"), F.col("previous_last_seen_ms"))
    )
    corrected_df = recomputed_df.withColumns(
        {
            "device_count": F.greatest("device_count", "previous_device_count"),
            "block_count": F.greatest("block_count", "previous_block_count"),
            "last_seen_ms": F.coalesce(seen_ms, "previous_last_seen_ms"),
            "was_seen": seen_ms.isNotNull(),
        }
    )
    previous_values = F.struct(
        *(F.col(f"previous_{name}").alias(name) for name in _CORRECTED_COLUMN_TYPES)
    )
    return corrected_df.filter(previous_values != F.struct(*_CORRECTED_COLUMN_TYPES))


def _find_affected_rows(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return a superset of stored rows sharing a device, or a block and window, with a new event.

    The two sides of the union are disjoint, which avoids the memory cost of deduplicating them.
    """
    device_ids_df = new_df.select("device_id")
    device_matches_df = prefilter_by_keys(stored_df, device_ids_df, POSITION_COLUMNS)
    block_matches_df = stage(
        prefilter_by_keys(
            stored_df, new_df.select("record_key", "window_start"), POSITION_COLUMNS
        )
    )
    return device_matches_df.unionByName(
        exclude_by_keys(block_matches_df, device_ids_df, POSITION_COLUMNS)
    )
