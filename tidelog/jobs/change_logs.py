"""Jobs over a stored changelog. Null keys and malformed values go to `output/quarantine`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.columns import LOG_COLUMNS, POSITION_COLUMNS
from tidelog.functions.times import DAY_MS
from tidelog.jobs.increments import run_increment
from tidelog.jobs.quarantine import write_with_quarantine
from tidelog.operators import latest
from tidelog.operators.validation import (
    get_valid_records,
    validate_updates,
    prune_columns,
)
from tidelog.sources.logs import read_log
from tidelog.state.latest import UPDATE_COLUMNS, VALUE_COLUMNS, LatestValueTable
from tidelog.state.settings import save_or_validate_settings
from tidelog.storage.outputs import write_table
from tidelog.storage.scratch import scratch_scope, stage


def check_for_table(log: DataFrame) -> DataFrame:
    """Validate a batch or streaming changelog, keeping the columns its table and quarantine need."""
    return prune_columns(validate_updates(log), *UPDATE_COLUMNS, *VALUE_COLUMNS)


def build_latest_table(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the latest value per partition and key to `output/table`, excluding deleted keys."""

    def build_entries(updates_df: DataFrame) -> DataFrame:
        return latest.materialize_changelog(updates_df).withColumnRenamed(
            "event_ms", "seen_ms"
        )

    return _build_from_change_log(spark, source, output, "table", build_entries)


def build_last_seen_snapshot(
    spark: SparkSession, source: str, output: str
) -> DataFrame:
    """Write one `seen_ms` per `device_id` in the current table to `output/snapshot`."""
    return _build_from_change_log(
        spark, source, output, "snapshot", latest.newest_entry_times
    )


def build_version_table(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write every value with its validity interval (SCD Type 2) to `output/versions`."""

    def build_versions(updates_df: DataFrame) -> DataFrame:
        versions_df = latest.with_validity_interval(updates_df).filter(
            ~F.col("is_delete")
        )
        valid_from = F.col("event_ms").alias("valid_from_ms")
        return versions_df.select(
            *POSITION_COLUMNS,
            "record_key",
            valid_from,
            "valid_to_ms",
            "ended_by",
            "device_action",
        )

    return _build_from_change_log(spark, source, output, "versions", build_versions)


@scratch_scope()
def compact_log(
    spark: SparkSession, source: str, output: str, delete_retention_ms: int = DAY_MS
) -> DataFrame:
    """Copy each key's latest record unchanged to `output/log`, dropping expired tombstones."""
    decoded_df = validate_updates(read_log(spark, source))
    validated_df = stage(
        decoded_df.select(*LOG_COLUMNS, "event_ms", "is_delete", "reason")
    )
    compacted_df = latest.compact(
        get_valid_records(validated_df), delete_retention_ms
    ).select(*LOG_COLUMNS)
    return write_with_quarantine(
        lambda: write_table(compacted_df, f"{output}/log"), validated_df, output
    )


def open_latest_value_table(spark: SparkSession, output: str) -> LatestValueTable:
    """Open the table that `apply_new_changes` or the latest-value stream maintains in `output`."""
    return LatestValueTable(spark, f"{output}/table")


def apply_new_changes(
    spark: SparkSession, source: str, output: str, *, until: DataFrame | None = None
) -> DataFrame:
    """Merge unread changes into `output/table` and return the merge action for each key."""
    save_or_validate_settings(spark, output, job="apply_new_changes")
    table = open_latest_value_table(spark, output)
    batch_ids = run_increment(
        read_log(spark, source), output, check_for_table, table.apply, until
    )
    return latest.classify_merge_actions(
        table.read(before=min(batch_ids, default=None)), table.read()
    )


@scratch_scope()
def _build_from_change_log(
    spark: SparkSession,
    source: str,
    output: str,
    table: str,
    shape: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Decode the log once, write the updates transformed by `shape`, and quarantine bad records."""
    validated_df = stage(check_for_table(read_log(spark, source)))
    updates_df = get_valid_records(validated_df).select(*UPDATE_COLUMNS, *VALUE_COLUMNS)
    return write_with_quarantine(
        lambda: write_table(shape(updates_df), f"{output}/{table}"),
        validated_df,
        output,
    )
