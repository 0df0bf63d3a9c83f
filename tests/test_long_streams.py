"""Test streaming jobs with compaction, out-of-sync sources, large state and concurrent reads."""

from bisect import bisect_left
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.building import START_MS, Record, document
from tests.comparing import assert_same_rows, run_sql, run_sql_as_dicts
from tests.failing import failing_once
from tests.measuring import rows_moved
from tests.sites import line
from tests.walkthrough import EVENTS, EXPECTED
from tidelog.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from tidelog.jobs.words import open_word_count_table
from tidelog.operators.documents import decode_published
from tidelog.operators.stamping import COUNT_LABEL
from tidelog.plans.dataset import Dataset
from tidelog.sources import logs
from tidelog.state.clock import PartitionClock
from tidelog.state.counts import OpenWindowCounts
from tidelog.state.history import HistoryState
from tidelog.storage import tables
from tidelog.storage.batches import BatchFolders
from tidelog.streaming import devices, history, joins, words
from tidelog.streaming.replay import Replay
from tidelog.streaming.runner import TriggerConfig, state_path
from tidelog.streaming.tables import sighting_table

NUM_BATCHES = tables.COMPACTION_INTERVAL + 2
JOINED_COLUMNS = (
    "log_partition",
    "log_offset",
    "device_id",
    "event_ms",
    "matched",
    "last_seen_ms",
)


def make_long_replay(spark, data_dir, log_name):
    return Replay.by_offset(Dataset(spark, data_dir).log(log_name), batches=NUM_BATCHES)


def test_last_seen_join_retains_versions_when_changelog_is_days_ahead(
    spark, awkward_data
):
    data = Dataset(spark, awkward_data)
    changes = data.log("last_seen_log").withColumn(
        "delivery", F.col("log_offset") % (NUM_BATCHES - 2)
    )
    events = data.log("device_log").withColumn(
        "delivery", NUM_BATCHES - 1 - F.col("log_offset") % 2
    )
    output = Replay([events, changes], NUM_BATCHES).run(joins.start_last_seen_join)
    expected = run_sql("last_seen_asof_join", awkward_data)[1]
    assert_same_rows(
        joins.joined_events(spark, output).select(*JOINED_COLUMNS), expected
    )


def test_late_event_does_not_overwrite_latest_feedback_record(spark, site):
    for offset, event_ms in enumerate([100, 50]):
        site.run(
            joins.start_feedback_join, [Record(0, offset, event_ms, "A", document("d"))]
        )
    latest_df = sighting_table(spark, f"{site.output}/feedback").newest.read()
    assert_same_rows(latest_df.select("event_ms"), [(100,)])
    site.run(joins.start_feedback_join, [Record(0, 2, 200, "A", document("d"))])
    joined_df = joins.joined_events(spark, site.output).select(
        "event_ms", "last_seen_ms"
    )
    assert_same_rows(joined_df, [(100, 0), (50, 0), (200, 100)])


def test_feedback_join_in_offset_order_uses_current_and_prior_batches(
    spark, awkward_data
):
    replay = make_long_replay(spark, awkward_data, "device_log")
    joined_df = joins.joined_events(spark, replay.run(joins.start_feedback_join))
    batch_ids = {
        (row.log_partition, row.log_offset): int(row.file_path.split("/")[-2])
        for row in spark.read.parquet(replay.sources[0], recursiveFileLookup=True)
        .select("*", "_metadata.file_path")
        .collect()
    }
    events_by_batch = defaultdict(list)
    times_by_device = defaultdict(list)
    expected = []
    for event in run_sql_as_dicts("last_seen_asof_join", awkward_data):
        events_by_batch[batch_ids[event["log_partition"], event["log_offset"]]].append(
            event
        )
    for _, events in sorted(events_by_batch.items()):
        for event in events:
            times_by_device[event["device_id"]].append(event["event_ms"])
        for event in events:
            times = sorted(times_by_device[event["device_id"]])
            earlier_times = times[: bisect_left(times, event["event_ms"])]
            expected.append(
                (
                    event["log_partition"],
                    event["log_offset"],
                    max(earlier_times, default=None),
                )
            )
    actual_df = joined_df.select(
        *JOINED_COLUMNS[:2], F.when(F.col("matched"), F.col("last_seen_ms"))
    )
    assert_same_rows(actual_df, expected)


def test_window_count_join_evicts_closed_windows_without_losing_rows(
    spark, awkward_data
):
    replay = make_long_replay(spark, awkward_data, "device_log")
    log_df = joins.counted_log(spark, replay.run(joins.start_window_count_join)).read()
    actual_df = decode_published(log_df).select(
        *JOINED_COLUMNS[:2], F.col("meta")[COUNT_LABEL].cast("bigint")
    )
    expected = run_sql("stream_window_count_join", awkward_data)[1]
    assert_same_rows(actual_df, [(*row[:2], row[5]) for row in expected])

    state_dir = state_path(replay.progress)
    open_counts = OpenWindowCounts(
        spark,
        f"{state_dir}/counts",
        PartitionClock(spark, f"{state_dir}/clock"),
        DAY_MS,
    )
    assert (
        0
        < open_counts.read().count()
        < len({(row[0], row[2], row[4]) for row in expected}) / 2
    )


def test_word_counts_and_lists_match_sql_after_many_batches(spark, awkward_data):
    output = make_long_replay(spark, awkward_data, "text_log").run(
        words.start_windowed_word_count
    )
    expected = [
        (*row[:2], row[3])
        for row in run_sql("stream_word_count_windowed", awkward_data)[1]
    ]
    assert_same_rows(
        open_word_count_table(spark, output).read().drop("previous_count"), expected
    )

    output = make_long_replay(spark, awkward_data, "text_log").run(
        words.start_word_lists
    )
    expected = run_sql("stream_collect_list_windowed", awkward_data)[1]
    assert_same_rows(words.read_latest_published_lists(spark, output), expected)


@pytest.mark.parametrize("start", [START_MS, -START_MS, -HOUR_MS])
def test_watermarks_support_pre_epoch_timestamps(spark, site, start):
    site.deliver(
        Record(0, n, start + n * DAY_MS, "A", document(f"d{n}")) for n in range(2)
    )
    site.run(devices.start_silence_alerts)
    alerts_df = devices.silence_alert_log(spark, site.output).read().drop("batch")
    assert_same_rows(alerts_df, [("d0", start, start + 6 * HOUR_MS)])

    output = f"{site.root}/closed"
    words.start_closed_word_count(
        spark, site.source, output, f"{output}/progress"
    ).wait()
    closed_df = words.closed_count_log(spark, output).read().drop("batch")
    assert_same_rows(
        closed_df, [(word, start, start + MINUTE_MS, 1) for word in ("", "id", "d0")]
    )


def test_single_event_batch_does_not_scan_or_rewrite_full_state(
    spark, site, monkeypatch
):
    monkeypatch.setattr(tables, "SMALL_TABLE_BYTES", 20_000)
    initial_events = [Record(0, n, n, "A", document(f"d{n}")) for n in range(20_000)]
    site.run(history.start_enrichment, initial_events)
    with rows_moved(spark) as row_counts:
        site.run(
            history.start_enrichment, [Record(0, 20_000, 30_000, "A", document("d7"))]
        )
    assert max(row_counts.values()) < 100
    assert_same_rows(
        site.enriched().filter("log_offset = 20000"), [(0, 20_000, 1, 20_000, 7)]
    )


def test_late_line_does_not_scan_unrelated_counts(spark, site, monkeypatch):
    monkeypatch.setattr(tables, "SMALL_TABLE_BYTES", 20_000)
    start_job = words.start_windowed_word_count
    site.run(start_job, [line(n, n * 10_000, f"w{n}") for n in range(20_000)])
    with rows_moved(spark) as row_counts:
        site.run(
            start_job, [line(0, 0, "w0", partition=1), line(20_000, 3 * DAY_MS, "new")]
        )
    assert max(row_counts.values()) < 100
    assert ("[w0@0/60000] 2", 1) in words.count_update_log(spark, site.output).read(
        [1]
    ).collect()


def test_word_lists_write_and_shuffle_each_occurrence_once(spark, site, monkeypatch):
    monkeypatch.setattr(tables, "SMALL_TABLE_BYTES", 20_000)
    with rows_moved(spark) as row_counts:
        site.run(
            words.start_word_lists, [line(n, n * 100, "a b c d") for n in range(10_000)]
        )
    assert max(row_counts["written"], row_counts["shuffled"]) < 1.1 * 40_000
    with rows_moved(spark) as row_counts:
        site.run(words.start_word_lists, [line(10_000, HOUR_MS, "a")])
    assert max(row_counts.values()) < 100
    with rows_moved(spark) as row_counts:
        site.run(words.start_word_lists, [line(0, 50, "a a", partition=1)])
    assert row_counts["shuffled"] < 700

    expected_items = ",".join(["0:0", "1:0", "1:0", *(f"0:{n}" for n in range(1, 600))])
    first_window_df = words.read_latest_published_lists(spark, site.output).filter(
        "word = 'a' AND window_start = 0"
    )
    assert_same_rows(first_window_df, [("a", 0, 602, expected_items)])


def test_state_store_recovers_from_failed_and_retried_batches(site, monkeypatch):
    monkeypatch.setattr(tables, "SMALL_TABLE_BYTES", 0)
    site.run(history.start_enrichment, EVENTS[:2])
    with failing_once(history, "encode_documents"):
        site.run(history.start_enrichment, EVENTS[2:4])
    site.run(history.start_enrichment)
    with failing_once(BatchFolders, "retire"):
        site.run(history.start_enrichment, EVENTS[4:])
    site.run(history.start_enrichment)
    assert_same_rows(site.enriched(), EXPECTED)


def test_state_snapshot_is_isolated_from_next_three_batches(spark, site):
    with site.start(
        history.start_enrichment, pace=TriggerConfig("100 milliseconds")
    ) as job:
        site.deliver(EVENTS[:2])
        job.catch_up()
        snapshot = HistoryState(spark, state_path(site.progress)).snapshot()
        for event in EVENTS[3:6]:
            site.deliver([event])
            job.catch_up()
        assert_same_rows(
            snapshot.counters.select("counter_key", "event_count"),
            [("d1", 2), ("A", 2)],
        )
        assert_same_rows(snapshot.last_seen, [(0, "d1", 70_000)])


def test_state_excludes_unpublished_events_after_strict_mode_failure(spark, site):
    site.run(history.start_enrichment, EVENTS[:1], strict=True)
    with pytest.raises(StreamingQueryException, match="null_value"):
        site.run(
            history.start_enrichment,
            [Record(0, 1, 0, "A", None), *EVENTS[2:5]],
            strict=True,
        )
    snapshot = HistoryState(spark, state_path(site.progress)).snapshot()
    assert_same_rows(
        snapshot.counters.select("counter_key", "event_count"), [("d1", 1), ("A", 1)]
    )
    assert_same_rows(snapshot.last_seen, [(0, "d1", 60_000)])


def test_backlog_is_processed_in_bounded_batches(site, monkeypatch):
    monkeypatch.setattr(logs, "BATCH_BYTES_PER_CORE", 1)
    for start in (0, 4, 8):
        site.deliver(EVENTS[start : start + 4])
    site.run(history.start_enrichment)
    assert len(list(Path(site.output).glob("reports/batch=*"))) == 3
    assert_same_rows(site.enriched(), EXPECTED)
