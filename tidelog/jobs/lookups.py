"""Jobs that store per-window counts and resolve lookup requests in batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.times import MINUTE_MS
from tidelog.operators.counts import count_windows, with_window_end
from tidelog.operators.lookups import (
    lookup_window_counts,
    lookup_last_event,
    prefilter_requested_events,
)
from tidelog.sources.logs import read_events
from tidelog.sources.requests import read_requests
from tidelog.storage.outputs import write_table
from tidelog.storage.scratch import scratch_scope, stage

_REQUEST_COLUMNS = ("request_id", "lookup_key")


def backfill_block_counts(
    spark: SparkSession, source: str, output: str, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Write a device log's event counts per block and window to `output/counts`."""
    counts_df = count_windows(
        read_events(spark, source), ["record_key"], window_ms, "event_count"
    )
    return write_table(with_window_end(counts_df, window_ms), f"{output}/counts")


@scratch_scope()
def answer_word_requests(
    spark: SparkSession,
    requests: str,
    counts: str,
    output: str,
    window_ms: int = MINUTE_MS,
) -> DataFrame:
    """Look up the word count for each 'word' store request in the `counts` table."""
    requests_df = read_requests(spark, requests, "word")
    counts_df = spark.read.parquet(counts)
    results_df = lookup_window_counts(
        requests_df, counts_df, "word", "word_count", window_ms
    ).select(
        *_REQUEST_COLUMNS, "window_count", F.col("total_count").alias("word_count")
    )
    return write_table(results_df, f"{output}/word_answers")


@scratch_scope()
def answer_block_requests(
    spark: SparkSession,
    requests: str,
    counts: str,
    output: str,
    window_ms: int = MINUTE_MS,
) -> DataFrame:
    """Look up the event count and peak window for each 'block' store request in `counts`."""
    requests_df = read_requests(spark, requests, "block")
    counts_df = spark.read.parquet(counts)
    results_df = lookup_window_counts(
        requests_df, counts_df, "record_key", "event_count", window_ms
    ).select(
        *_REQUEST_COLUMNS,
        F.col("total_count").alias("event_count"),
        "peak_count",
        "peak_window_start",
    )
    return write_table(results_df, f"{output}/block_answers")


@scratch_scope()
def answer_device_requests(
    spark: SparkSession, requests: str, source: str, output: str
) -> DataFrame:
    """Look up when and where the device was last seen for each 'device' store request."""
    requests_df = read_requests(spark, requests, "device")
    events_df = stage(
        prefilter_requested_events(read_events(spark, source), requests_df)
    )
    results_df = lookup_last_event(requests_df, events_df).drop(
        "store_name", "from_ms", "to_ms"
    )
    return write_table(results_df, f"{output}/device_answers")
