"""Word count jobs over a stored text log. Records with a null value go to `output/quarantine`."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidelog.columns import POSITION_COLUMNS
from tidelog.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS
from tidelog.jobs.increments import run_increment
from tidelog.jobs.quarantine import write_with_quarantine
from tidelog.operators import counts, exports
from tidelog.operators.validation import validate_lines, prune_columns
from tidelog.sources.logs import read_lines, read_log, scan_lines
from tidelog.state.counts import WindowCountTable
from tidelog.state.settings import save_or_validate_settings
from tidelog.storage.outputs import write_table

ROLLUP_WINDOW_SIZES_MS = (5 * SECOND_MS, MINUTE_MS, HOUR_MS, DAY_MS)


def write_tokens(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write one row per word occurrence, with its position, to `output/tokens`."""
    tokens = counts.tokenize(read_lines(spark, source)).select(
        *POSITION_COLUMNS, "word_pos", "word"
    )
    return _write_output(tokens, source, output, "tokens")


def backfill_word_counts(
    spark: SparkSession, source: str, output: str, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Write word counts per window, including all late records, to `output/counts`."""
    word_counts = counts.count_words_in_windows(read_lines(spark, source), window_ms)
    return _write_output(
        counts.with_window_end(word_counts, window_ms), source, output, "counts"
    )


def roll_up_word_counts(
    spark: SparkSession,
    source: str,
    output: str,
    window_sizes: Sequence[int] = ROLLUP_WINDOW_SIZES_MS,
) -> DataFrame:
    """Write word counts for several window sizes to `output/counts`, partitioned by window size."""
    word_counts = counts.roll_up_words(read_lines(spark, source), window_sizes)
    return _write_output(
        word_counts, source, output, "counts", partition_by=["window_ms"]
    )


def export_count_lines(
    spark: SparkSession, source: str, output: str, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Write each word's count per window as a line of text under `output/lines`."""
    word_counts = counts.count_words_in_windows(read_lines(spark, source), window_ms)
    lines = exports.encode_count_lines(word_counts, "word_count", window_ms)
    return _write_output(lines, source, output, "lines", file_format="text")


def export_window_counts(
    spark: SparkSession, source: str, output: str, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Write each word's count per window as a binary record to `output/log`."""
    word_counts = counts.count_words_in_windows(read_lines(spark, source), window_ms)
    return _write_output(
        exports.encode_window_count_records(word_counts), source, output, "log"
    )


def export_total_counts(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write each word's all-time count as a binary record to `output/log`."""
    word_counts = counts.count_words(read_lines(spark, source))
    return _write_output(
        exports.encode_count_records(word_counts), source, output, "log"
    )


def export_total_lines(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write each word's all-time count as a line `word count` under `output/lines`."""
    lines = exports.encode_total_lines(
        counts.count_words(read_lines(spark, source)), "word_count"
    )
    return _write_output(lines, source, output, "lines", file_format="text")


def open_word_count_table(spark: SparkSession, output: str) -> WindowCountTable:
    """Open the table in `output` maintained by `merge_new_word_counts` or a word count stream."""
    return WindowCountTable(spark, f"{output}/counts", "word string")


def merge_new_word_counts(
    spark: SparkSession,
    source: str,
    output: str,
    window_ms: int = MINUTE_MS,
    *,
    until: DataFrame | None = None,
) -> DataFrame:
    """Merge word counts from unprocessed records into `output/counts` and return the changed rows."""
    save_or_validate_settings(
        spark, output, job="merge_new_word_counts", window_ms=window_ms
    )
    table = open_word_count_table(spark, output)

    def merge_batch(lines: DataFrame, batch_id: int) -> None:
        table.add(
            counts.count_windows(counts.tokenize(lines), ["word"], window_ms), batch_id
        )

    def validate(log: DataFrame) -> DataFrame:
        return prune_columns(validate_lines(log), "line")

    return table.changed_in(
        run_increment(read_log(spark, source), output, validate, merge_batch, until)
    )


def _write_output(
    df: DataFrame, source: str, output: str, table: str, **write_options: object
) -> DataFrame:
    """Write `df` to `output/table` and quarantine source records with a null value.

    Null values are found in a separate scan, which is cheaper than caching the whole log.
    """
    write_fn = partial(write_table, df, f"{output}/{table}", **write_options)
    return write_with_quarantine(write_fn, scan_lines(df.sparkSession, source), output)
