"""Jobs that enrich the events in a stored device log with their history.

Records that aren't valid events go to `output/quarantine`. Constant `labels`, such as the
application name, are appended after the lineage labels in each event's `meta`.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.times import MINUTE_MS
from tidelog.jobs.increments import run_increment
from tidelog.jobs.quarantine import (
    RecordCounter,
    read_quarantine,
    write_with_quarantine,
)
from tidelog.operators.documents import (
    DOCUMENT_SCHEMA,
    OK,
    decode_documents,
    encode_documents,
)
from tidelog.operators.history import (
    ENRICHMENT_INPUT_COLUMNS,
    CounterWindows,
    as_enriched_documents,
    flatten_enriched,
    with_history,
)
from tidelog.operators.latest import get_latest_by_offset
from tidelog.operators.stamping import restore_source_position
from tidelog.operators.validation import (
    get_valid_records,
    validate_events,
    find_stop_offsets,
    prune_columns,
)
from tidelog.sources.logs import ENVELOPE_SCHEMA, read_log
from tidelog.sources.offsets import filter_before_positions
from tidelog.state.history import HistoryState
from tidelog.state.settings import save_or_validate_settings
from tidelog.storage.batches import BatchLog
from tidelog.storage.outputs import write_table
from tidelog.storage.scratch import scratch_scope, stage

ENRICHED_SCHEMA = f"{ENVELOPE_SCHEMA}, {DOCUMENT_SCHEMA}"


def check_for_enrichment(log: DataFrame) -> DataFrame:
    """Validate a device log or stream, keeping the columns that enrichment and quarantine need."""
    return prune_columns(validate_events(log), *ENRICHMENT_INPUT_COLUMNS)


def backfill_history(
    spark: SparkSession,
    source: str,
    output: str,
    window_ms: int = MINUTE_MS,
    retention_ms: int | None = None,
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write the events that the enrichment stream would have produced to `output/enriched`."""
    windows = CounterWindows(window_ms, retention_ms)
    to_documents = partial(as_enriched_documents, extra_labels=labels)
    return _enrich_log(spark, source, output, "enriched", windows, to_documents)


def backfill_with_metrics(
    spark: SparkSession,
    source: str,
    output: str,
    window_ms: int = MINUTE_MS,
    retention_ms: int | None = None,
) -> DataFrame:
    """Backfill `output/enriched` and save metrics observed during the write to `output/metrics`."""
    observation = Observation()
    metrics = _build_run_metrics()

    def to_observed_documents(history_df: DataFrame) -> DataFrame:
        metric_exprs = (expr.alias(name) for name, (expr, _) in metrics.items())
        return as_enriched_documents(history_df.observe(observation, *metric_exprs))

    _enrich_log(
        spark,
        source,
        output,
        "enriched",
        CounterWindows(window_ms, retention_ms),
        to_observed_documents,
    )
    metric_values = observation.get
    metric_columns = [
        F.lit(metric_values[name]).cast(dtype).alias(name)
        for name, (_, dtype) in metrics.items()
    ]
    return write_table(
        spark.range(1, numPartitions=1).select(metric_columns), f"{output}/metrics"
    )


def export_history(
    spark: SparkSession,
    source: str,
    output: str,
    window_ms: int = MINUTE_MS,
    retention_ms: int | None = None,
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write enriched events as JSON to `output/log`, preserving their keys and timestamps."""

    def to_log_records(history_df: DataFrame) -> DataFrame:
        return encode_documents(as_enriched_documents(history_df, labels))

    windows = CounterWindows(window_ms, retention_ms)
    return _enrich_log(spark, source, output, "log", windows, to_log_records)


def reingest_enriched_log(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Read an enriched JSON log and write each block's latest event to `output/latest`.

    An enriched log should contain only valid documents, so any other record fails the job.
    """
    error_message = F.format_string(
        "enriched record at partition %d, offset %d is %s",
        "log_partition",
        "log_offset",
        "status",
    )
    documents_df = decode_documents(read_log(spark, source)).filter(
        F.assert_true(F.col("status") == OK, error_message).isNull()
    )
    events_df = flatten_enriched(restore_source_position(documents_df)).drop(
        "record_value", "status", "meta"
    )
    return write_table(get_latest_by_offset(events_df), f"{output}/latest")


@scratch_scope()
def backfill_until_bad_record(
    spark: SparkSession,
    source: str,
    output: str,
    window_ms: int = MINUTE_MS,
    retention_ms: int | None = None,
) -> DataFrame:
    """Backfill each partition up to its first bad record and write a report to `output/stops`."""
    validated_df = stage(check_for_enrichment(read_log(spark, source)))
    stop_offsets_df = stage(find_stop_offsets(validated_df))
    history_df = with_history(
        filter_before_positions(get_valid_records(validated_df), stop_offsets_df),
        CounterWindows(window_ms, retention_ms),
    )
    enriched_df = write_table(as_enriched_documents(history_df), f"{output}/enriched")

    written_count = F.coalesce("count", F.lit(0))
    report_df = stop_offsets_df.join(
        enriched_df.groupBy("log_partition").count(), "log_partition", "left"
    ).select(
        "log_partition",
        "stop_offset",
        "reason",
        written_count.alias("events_written"),
        (F.col("record_count") - written_count).alias("records_left"),
    )
    return write_table(report_df, f"{output}/stops")


def enrich_new_records(
    spark: SparkSession,
    source: str,
    output: str,
    window_ms: int = MINUTE_MS,
    retention_ms: int | None = None,
    labels: Mapping[str, str] | None = None,
    *,
    until: DataFrame | None = None,
) -> DataFrame:
    """Enrich unread records using `output/state`, append them to `output/enriched` and return them."""
    windows = CounterWindows(window_ms, retention_ms)
    save_or_validate_settings(
        spark, output, job="enrich_new_records", **windows.settings()
    )
    state = HistoryState(spark, f"{output}/state", windows)
    enriched_log = BatchLog(spark, f"{output}/enriched", ENRICHED_SCHEMA)

    def publish(history_df: DataFrame, batch_id: int) -> None:
        enriched_log.append(as_enriched_documents(history_df, labels), batch_id)

    log_df = read_log(spark, source)
    process_batch = partial(state.enrich, publish=publish)
    return enriched_log.read(
        run_increment(log_df, output, check_for_enrichment, process_batch, until)
    )


@scratch_scope()
def _enrich_log(
    spark: SparkSession,
    source: str,
    output: str,
    table: str,
    windows: CounterWindows,
    shape: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Decode once, write the transformed history and the quarantine, and reconcile record counts."""
    counter = RecordCounter()
    validated_df = stage(check_for_enrichment(counter.watch(read_log(spark, source))))
    events_df = get_valid_records(validated_df).select(*ENRICHMENT_INPUT_COLUMNS)
    enriched_df = write_with_quarantine(
        lambda: write_table(
            shape(with_history(events_df, windows)), f"{output}/{table}"
        ),
        validated_df,
        output,
    )
    counter.check(enriched_df, read_quarantine(spark, output))
    return enriched_df


def _build_run_metrics() -> dict[str, tuple[Column, str]]:
    return {
        "event_count": (F.count("*"), "bigint"),
        "expired_events": (F.count_if("expired"), "bigint"),
        "first_sightings": (F.count_if(F.col("previous_ms").isNull()), "bigint"),
        "min_event_ms": (F.min("event_ms"), "bigint"),
        "max_event_ms": (F.max("event_ms"), "bigint"),
        "max_device_count": (F.max("device_count"), "int"),
        "max_block_count": (F.max("block_count"), "int"),
    }
