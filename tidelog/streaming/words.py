"""Word counts on a stream of text lines.

If `grace_ms` is not set, a window accepts late records until 24 hours after its start.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.columns import POSITION_COLUMNS, TIME_ORDER_COLUMNS
from tidelog.execution import BatchHandler
from tidelog.functions.text import has_words
from tidelog.functions.times import MINUTE_MS, watermark_shift_ms
from tidelog.jobs.words import open_word_count_table
from tidelog.operators import counts, exports, lists
from tidelog.operators.lateness import resolve_grace_ms
from tidelog.operators.latest import get_latest_by_key
from tidelog.operators.validation import (
    get_valid_records,
    validate_lines,
    prune_columns,
)
from tidelog.state.clock import PartitionClock
from tidelog.state.counts import CountTable, WordOccurrenceTable
from tidelog.storage.batches import BATCH_COLUMN, BatchLog
from tidelog.streaming.runner import TriggerConfig, RunningJob, StreamJob

_WORD_WINDOW_KEYS = ("word", "window_start")


def start_windowed_word_count(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    window_ms: int = MINUTE_MS,
    grace_ms: int | None = None,
    every_occurrence: bool = False,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Count each word per window, and append changed counts as text to `output/updates`.

    A batch emits each changed count once, or every intermediate count if `every_occurrence` is set.
    The current counts can be read at any time from the table in `output/counts`.
    """
    job = StreamJob(spark, output, progress, pace).claim(
        "windowed_word_count", window_ms=window_ms
    )
    table = open_word_count_table(spark, output)
    update_log = count_update_log(spark, output)

    def update_counts(lines_df: DataFrame, batch: int) -> None:
        changed_df = table.add(_count_words(lines_df), batch)
        updates_df = (
            counts.explode_count_changes(changed_df) if every_occurrence else changed_df
        )
        update_log.append(
            exports.encode_count_lines(updates_df, "count", window_ms), batch
        )

    return _start_with_grace_period(job, source, window_ms, grace_ms, update_counts)


def count_update_log(spark: SparkSession, output: str) -> BatchLog:
    """Return the log of text updates written by the windowed or all-time word count job."""
    return BatchLog(spark, f"{output}/updates", exports.LINES_SCHEMA, "text")


def start_binary_window_count(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    window_ms: int = MINUTE_MS,
    grace_ms: int | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Count each word per window, and append changed counts as binary records to `output/log`.

    Records are keyed by word and window, so a compacted topic retains one count per pair.
    """
    job = StreamJob(spark, output, progress, pace).claim(
        "binary_window_count", window_ms=window_ms
    )
    table = open_word_count_table(spark, output)
    record_log = count_record_log(spark, output)

    def update_counts(lines_df: DataFrame, batch: int) -> None:
        changed_df = table.add(_count_words(lines_df), batch).withColumnRenamed(
            "count", "word_count"
        )
        record_log.append(exports.encode_window_count_records(changed_df), batch)

    return _start_with_grace_period(job, source, window_ms, grace_ms, update_counts)


def start_total_word_count(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Maintain all-time word counts, and append changed counts as binary records to `output/log`."""
    job = StreamJob(spark, output, progress, pace).claim("total_word_count")
    validated_df = validate_lines(job.read(source))
    records_df = exports.encode_count_records(
        counts.count_words(get_valid_records(validated_df))
    )
    return job.start_aggregation(
        prune_columns(validated_df),
        records_df,
        "update",
        count_record_log(spark, output),
    )


def start_total_updates(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """For every occurrence, append its word's new all-time count to `output/updates` as text.

    Lines are formatted as `word count`. Each batch is aggregated first and the count changes are
    exploded afterwards, so frequent words don't cause task skew.
    """
    job = StreamJob(spark, output, progress, pace).claim("total_updates")
    totals_table = CountTable(spark, f"{job.state_path}/totals", "word string")
    update_log = count_update_log(spark, output)

    def update_counts(lines_df: DataFrame, batch: int) -> None:
        changed_df = totals_table.add(
            counts.tokenize(lines_df).groupBy("word").count(), batch
        )
        update_log.append(
            exports.encode_total_lines(
                counts.explode_count_changes(changed_df), "count"
            ),
            batch,
        )

    return job.start(
        prune_columns(validate_lines(job.read(source)), "line"), update_counts
    )


def count_record_log(spark: SparkSession, output: str) -> BatchLog:
    """Return the log of records written by the all-time or binary windowed word count job."""
    return BatchLog(spark, f"{output}/log", exports.RECORDS_SCHEMA)


def read_latest_count_records(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest record for each key in `count_record_log`."""
    return get_latest_by_key(
        count_record_log(spark, output).read(), ["record_key"], [BATCH_COLUMN]
    ).drop(BATCH_COLUMN)


def start_closed_word_count(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    window_ms: int = MINUTE_MS,
    grace_ms: int | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Append each window's final word counts to `output/closed` once its grace period has ended.

    Finalizing a count requires tracking event time across all partitions, so this job uses Spark's
    global watermark, which also evicts the state of closed windows.
    """
    job = StreamJob(spark, output, progress, pace).claim(
        "closed_word_count", window_ms=window_ms
    )
    validated_df = validate_lines(job.read(source))
    shift_ms = watermark_shift_ms(window_ms)
    closed_df = (
        counts.tokenize(get_valid_records(validated_df))
        .withColumn("shifted", F.timestamp_millis(F.col("event_ms") + shift_ms))
        .withWatermark(
            "shifted", f"{resolve_grace_ms(window_ms, grace_ms)} milliseconds"
        )
        .groupBy("word", F.window("shifted", f"{window_ms} milliseconds"))
        .agg(F.count("*").alias("word_count"))
        .withColumn("window_start", F.unix_millis("window.start") - shift_ms)
        .withColumn("window_end", F.unix_millis("window.end") - shift_ms)
    )
    return job.start_aggregation(
        prune_columns(validated_df),
        closed_df,
        "append",
        closed_count_log(spark, output),
    )


def closed_count_log(spark: SparkSession, output: str) -> BatchLog:
    """Return the log of final word counts for closed windows."""
    schema = "word string, window_start bigint, window_end bigint, word_count bigint"
    return BatchLog(spark, f"{output}/closed", schema)


def start_word_lists(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    window_ms: int = MINUTE_MS,
    grace_ms: int | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """List each word's occurrences per window, and append changed lists to `output/lists`.

    Items are formatted as `partition:offset` and sorted by time. Long lists are written in segments.
    """
    job = StreamJob(spark, output, progress, pace).claim(
        "word_lists", window_ms=window_ms
    )
    occurrence_table = WordOccurrenceTable(spark, f"{job.state_path}/lists")
    update_log = _list_update_log(spark, output)

    def update_lists(lines_df: DataFrame, batch: int) -> None:
        sort_columns = [*TIME_ORDER_COLUMNS, "word_pos"]
        item = F.concat_ws(":", *POSITION_COLUMNS)
        occurrences_df = occurrence_table.extend(counts.tokenize(lines_df), batch)
        update_log.append(
            lists.build_list_segments(
                occurrences_df, _WORD_WINDOW_KEYS, sort_columns, item
            ),
            batch,
        )

    return _start_with_grace_period(job, source, window_ms, grace_ms, update_lists)


def read_latest_published_lists(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest published `item_count` and `items` for each `word` and `window_start`."""
    last_batch = F.max(BATCH_COLUMN).over(Window.partitionBy(*_WORD_WINDOW_KEYS))
    segments_df = (
        _list_update_log(spark, output).read().withColumn("last_batch", last_batch)
    )
    return lists.merge_list_segments(
        segments_df.filter(F.col(BATCH_COLUMN) == F.col("last_batch")),
        _WORD_WINDOW_KEYS,
    )


def _count_words(lines_df: DataFrame) -> DataFrame:
    return counts.tokenize(lines_df).groupBy(*_WORD_WINDOW_KEYS).count()


def _list_update_log(spark: SparkSession, output: str) -> BatchLog:
    schema = f"word string, window_start bigint, {lists.SEGMENT_SCHEMA}"
    return BatchLog(spark, f"{output}/lists", schema)


def _start_with_grace_period(
    job: StreamJob,
    source: str,
    window_ms: int,
    grace_ms: int | None,
    step: BatchHandler,
) -> RunningJob:
    """Run `step` on lines within the grace period. Only lines with words advance the partition clock."""
    clock = PartitionClock(job.spark, f"{job.state_path}/clock")

    def process_batch(lines_df: DataFrame, batch: int) -> None:
        step(
            clock.admit(lines_df.filter("has_words"), batch, window_ms, grace_ms), batch
        )

    validated_df = prune_columns(validate_lines(job.read(source)), "line")
    return job.start(
        validated_df.withColumn("has_words", has_words("line")), process_batch
    )
