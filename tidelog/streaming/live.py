"""Queries against streaming job tables that are safe to run while the jobs are active."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.times import MINUTE_MS
from tidelog.jobs.quarantine import BatchIngestor
from tidelog.jobs.words import open_word_count_table
from tidelog.operators.history import flatten_enriched
from tidelog.operators.lookups import (
    lookup_window_counts,
    lookup_last_event,
    prefilter_requested_events,
)
from tidelog.operators.skew import skew_join
from tidelog.sources.requests import read_requests
from tidelog.state.history import HistoryState
from tidelog.storage.outputs import write_table
from tidelog.storage.scratch import scratch_scope, stage
from tidelog.streaming.history import last_event_table, open_counters
from tidelog.streaming.runner import state_path


@scratch_scope()
def answer_from_live_state(
    spark: SparkSession,
    requests: str,
    word_count_output: str,
    fan_out_output: str,
    output: str,
    window_ms: int = MINUTE_MS,
) -> DataFrame:
    """Answer 'word' and 'device' lookup requests as of each job's last completed batch.

    A word request returns its current `word_count` across the windows that start in its time range.
    A device request returns the latest of the device's per-partition last-seen rows in its range.
    Results are written to `output/answers` and are unaffected by later batches.
    """
    next_word_batch, next_fan_out_batch = (
        BatchIngestor(spark, path).next_batch()
        for path in (word_count_output, fan_out_output)
    )
    counts = open_word_count_table(spark, word_count_output).read(
        before=next_word_batch
    )
    last_seen = flatten_enriched(
        last_event_table(spark, fan_out_output).read(before=next_fan_out_batch)
    )
    word_results = _answer_word_requests(
        read_requests(spark, requests, "word"), counts, window_ms
    )
    device_results = _answer_device_requests(
        read_requests(spark, requests, "device"), last_seen
    )
    return write_table(
        word_results.unionByName(device_results, allowMissingColumns=True),
        f"{output}/answers",
    )


@scratch_scope()
def answer_from_enrichment_state(
    spark: SparkSession, requests: str, progress: str, output: str
) -> DataFrame:
    """Answer 'device' and 'block' lookup requests from an enrichment job's state.

    `open_event_count` sums the key's open counters whose windows start in the request's time range.
    `seen_ms` is the latest of a device's per-partition last-seen times in that range. Both are as
    of the job's last completed batch. Results are written to `output/answers`.
    """
    state = HistoryState(spark, state_path(progress)).snapshot()
    counters = state.counters.select(
        "scope", "counter_key", "window_start", "event_count"
    )
    last_seen = state.last_seen.select(
        F.lit("device"), "device_id", "seen_ms", F.lit(None)
    )
    state_df = counters.union(last_seen).toDF(
        "store_name", "lookup_key", "entry_ms", "event_count"
    )

    requests_df = stage(read_requests(spark, requests, "device", "block"))
    in_range = F.col("entry_ms").between(F.col("from_ms"), F.col("to_ms"))
    event_count = F.col("event_count")
    results = (
        skew_join(
            requests_df, state_df, ["store_name", "lookup_key"], ["request_id"], "left"
        )
        .groupBy("request_id", "store_name", "lookup_key")
        .agg(
            F.coalesce(F.sum(F.when(in_range, event_count)), F.lit(0)).alias(
                "open_event_count"
            ),
            F.max(F.when(in_range & event_count.isNull(), F.col("entry_ms"))).alias(
                "seen_ms"
            ),
        )
    )
    return write_table(results, f"{output}/answers")


def export_open_counters(spark: SparkSession, progress: str, output: str) -> DataFrame:
    """Export an enrichment job's open counters to `output/counters`."""
    return write_table(open_counters(spark, progress), f"{output}/counters")


def _answer_word_requests(
    requests: DataFrame, counts: DataFrame, window_ms: int
) -> DataFrame:
    return lookup_window_counts(requests, counts, "word", "count", window_ms).select(
        "request_id",
        "store_name",
        "lookup_key",
        (F.col("window_count") > 0).alias("found"),
        F.col("total_count").alias("word_count"),
    )


def _answer_device_requests(requests: DataFrame, last_seen: DataFrame) -> DataFrame:
    results = lookup_last_event(
        requests, stage(prefilter_requested_events(last_seen, requests))
    )
    return results.drop("from_ms", "to_ms")
