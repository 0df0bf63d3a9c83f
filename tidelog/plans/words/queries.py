"""Batch and streaming word counts over `text_log`. Retried records are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.columns import POSITION_COLUMNS
from tidelog.functions.times import MINUTE_MS, window_start
from tidelog.jobs import words as jobs
from tidelog.operators import counts, exports
from tidelog.plans.dataset import Dataset, get_table_path
from tidelog.reports import words as reports
from tidelog.sources.logs import repartition_small_scan, scan_lines
from tidelog.storage.batches import BATCH_COLUMN
from tidelog.storage.scratch import create_scratch_folder
from tidelog.streaming import words as streams
from tidelog.streaming.replay import Replay


def text_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each record as a line of text with its partition, offset and event time."""
    lines_df = scan_lines(spark, get_table_path(data_dir, "text_log"))
    return lines_df.select(*POSITION_COLUMNS, "topic", "record_key", "event_ms", "line")


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each line into lowercase words, one row per occurrence."""
    return jobs.write_tokens(
        spark, get_table_path(data_dir, "text_log"), create_scratch_folder(spark)
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word across the entire log."""
    return counts.count_words(Dataset(spark, data_dir).lines())


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's total count and document frequency in the `documents` table."""
    reader = spark.read.schema("doc_id bigint, text string")
    documents_df = repartition_small_scan(
        reader.parquet(get_table_path(data_dir, "documents")), "doc_id"
    )
    return counts.count_document_words(documents_df, "text")


def word_count_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill per-minute word counts, including all late records."""
    return jobs.backfill_word_counts(
        spark, get_table_path(data_dir, "text_log"), create_scratch_folder(spark)
    )


def word_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up word counts into one table at five-second, minute, hour and day granularity."""
    return jobs.roll_up_word_counts(
        spark, get_table_path(data_dir, "text_log"), create_scratch_folder(spark)
    )


def word_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log of per-minute word counts, with one running count per occurrence."""
    lines_df = (
        Dataset(spark, data_dir)
        .lines()
        .withColumn("window_start", window_start(MINUTE_MS))
    )
    running_counts_df = counts.with_running_token_count(
        lines_df, ["word", "window_start"]
    )
    return running_counts_df.select(
        *POSITION_COLUMNS, "word_pos", "word", "window_start", "running_count"
    )


def word_count_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word occurrence with that word's running total."""
    running_counts_df = counts.with_running_token_count(
        Dataset(spark, data_dir).lines(), ["word"]
    )
    return running_counts_df.select(
        *POSITION_COLUMNS, "word_pos", "word", "event_ms", "running_count"
    )


def word_count_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences the stream would accept or drop as late, per word and minute."""
    return counts.count_on_time_and_late_words(Dataset(spark, data_dir).lines())


def word_count_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge committed records, then new ones, and return the counts with their merge actions."""
    dataset = Dataset(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    source_path = dataset.path("text_log")
    jobs.merge_new_word_counts(
        spark, source_path, output_dir, until=dataset.committed("text_log")
    )
    changes_df = jobs.merge_new_word_counts(spark, source_path, output_dir)

    table = jobs.open_word_count_table(spark, output_dir)
    old_count = F.col("old_count")
    merge_action = (
        F.when(old_count.isNull(), "keep")
        .when(old_count == 0, "insert")
        .otherwise("update")
    )
    old_counts_df = changes_df.select(
        *table.keys, F.col("previous_count").alias("old_count")
    )
    return (
        table.read()
        .join(old_counts_df, table.keys, "left")
        .select(
            *table.keys,
            F.coalesce(old_count, "count").alias("old_count"),
            F.col("count").alias("word_count"),
            merge_action.alias("merge_action"),
        )
    )


def count_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export per-minute counts as text lines in the format `[word@start/end] count`."""
    return jobs.export_count_lines(
        spark, get_table_path(data_dir, "text_log"), create_scratch_folder(spark)
    )


def total_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export total counts as text lines in the format `word count`."""
    return jobs.export_total_lines(
        spark, get_table_path(data_dir, "text_log"), create_scratch_folder(spark)
    )


def count_binary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export total counts as binary records and return them in hex and decoded form."""
    exported_df = jobs.export_total_counts(
        spark, get_table_path(data_dir, "text_log"), create_scratch_folder(spark)
    )
    return _hex_encode_records(exports.decode_count_records(exported_df))


def window_count_binary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export per-minute counts as binary records and return them in hex and decoded form."""
    exported_df = jobs.export_window_counts(
        spark, get_table_path(data_dir, "text_log"), create_scratch_folder(spark)
    )
    return _hex_encode_records(exports.decode_window_count_records(exported_df))


def top_words_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per hour."""
    return reports.get_top_words(Dataset(spark, data_dir).lines())


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words per hour by hour-over-hour growth."""
    return reports.trending_words(Dataset(spark, data_dir).lines())


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new words per hour, which measures state growth for the total word count."""
    return reports.vocabulary_growth(Dataset(spark, data_dir).lines())


def approx_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for words that make up at least 0.1% of a day's occurrences."""
    return reports.find_heavy_hitters(Dataset(spark, data_dir).lines())


def stream_word_count_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest count published by the stream for each word and minute."""
    output_dir = _build_replay(spark, data_dir).run(streams.start_windowed_word_count)
    return (
        exports.decode_count_lines(streams.count_update_log(spark, output_dir).read())
        .groupBy("word", "window_start", "window_end")
        .agg(F.max_by("word_count", BATCH_COLUMN).alias("word_count"))
    )


def stream_word_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines the streaming word count publishes when emitting an update per occurrence."""
    output_dir = _build_replay(spark, data_dir).run(
        streams.start_windowed_word_count, every_occurrence=True
    )
    return exports.decode_count_lines(
        streams.count_update_log(spark, output_dir).read()
    ).select("word", "window_start", F.col("word_count").alias("running_count"), "line")


def stream_word_count_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts published before and after a stream restart at the committed offsets."""
    dataset = Dataset(spark, data_dir)
    replay = Replay.around(dataset.log("text_log"), dataset.committed("text_log"))
    update_log = streams.count_update_log(spark, replay.output)
    stop_batch_id, _ = [
        update_log.last_batch() for _ in replay.runs(streams.start_windowed_word_count)
    ]
    count_at_stop = F.max_by(
        "word_count", F.when(F.col(BATCH_COLUMN) <= stop_batch_id, F.col(BATCH_COLUMN))
    )
    return (
        exports.decode_count_lines(update_log.read())
        .groupBy("word", "window_start")
        .agg(
            F.coalesce(count_at_stop, F.lit(0)).alias("count_at_stop"),
            F.max_by("word_count", BATCH_COLUMN).alias("word_count"),
        )
    )


def stream_window_count_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's latest binary record per word and minute, in hex and decoded form."""
    output_dir = _build_replay(spark, data_dir).run(streams.start_binary_window_count)
    return _hex_encode_records(
        exports.decode_window_count_records(
            streams.read_latest_count_records(spark, output_dir)
        )
    )


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest binary record per word published by the total word count stream."""
    output_dir = _build_replay(spark, data_dir).run(streams.start_total_word_count)
    totals_df = exports.decode_count_records(
        streams.read_latest_count_records(spark, output_dir)
    )
    return totals_df.select(
        "word", "word_count", F.hex("record_value").alias("value_hex")
    )


def stream_word_total_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running-total line emitted by the stream for each word occurrence."""
    output_dir = _build_replay(spark, data_dir).run(streams.start_total_updates)
    return exports.decode_total_lines(
        streams.count_update_log(spark, output_dir).read(), "running_count"
    )


def stream_word_count_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final counts the stream appended for one-minute windows past their grace period."""
    output_dir = _build_replay(spark, data_dir).run(streams.start_closed_word_count)
    return streams.closed_count_log(spark, output_dir).read().drop(BATCH_COLUMN)


def stream_collect_list_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest list of source positions published by the stream per word and minute."""
    output_dir = _build_replay(spark, data_dir).run(streams.start_word_lists)
    position_lists_df = streams.read_latest_published_lists(spark, output_dir)
    return position_lists_df.withColumnsRenamed(
        {"item_count": "word_count", "items": "positions"}
    )


def _build_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.by_offset(Dataset(spark, data_dir).log("text_log"))


def _hex_encode_records(decoded_df: DataFrame) -> DataFrame:
    binary_columns = {"key_hex": "record_key", "value_hex": "record_value"}
    hex_columns = [
        F.hex(column).alias(alias) for alias, column in binary_columns.items()
    ]
    return decoded_df.select(*hex_columns, "*").drop(*binary_columns.values())
