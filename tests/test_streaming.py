"""Tests for streaming jobs: output timing, graceful shutdown, failure handling and recovery."""

import json
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import START_MS, Record, append_records, document
from tests.comparing import assert_same_rows, run_sql
from tests.failing import failing_once
from tests.sites import line
from tests.walkthrough import EVENTS, EXPECTED
from tidelog.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from tidelog.jobs.change_logs import open_latest_value_table
from tidelog.jobs.quarantine import read_quarantine
from tidelog.operators import skew
from tidelog.plans.dataset import Dataset
from tidelog.plans.lookups.queries import live_state_lookup
from tidelog.plans.words.queries import stream_word_count_closed
from tidelog.state.retries import RetryDeduplicator
from tidelog.storage.tables import COMPACTION_INTERVAL, KeyedTable
from tidelog.streaming import copies, devices, history, joins, tables, words
from tidelog.streaming.replay import Replay
from tidelog.streaming.runner import TriggerConfig, state_path


def test_word_count_emits_open_windows_and_keeps_stream_time_across_restarts(
    spark, site
):
    job = words.start_windowed_word_count
    # A line without words doesn't advance stream time.
    site.run(job, [line(0, 0, "a A"), line(1, 9 * DAY_MS, "?!"), line(2, 0, None)])
    site.run(job, [line(3, 1, "a"), line(4, DAY_MS, "b")])
    # The first window is now closed in partition 0, but not in partition 1.
    site.run(
        job, [line(5, 2, "a"), line(6, MINUTE_MS, "c"), line(0, 3, "a", partition=1)]
    )
    site.forget_last_commit()
    site.run(job)

    assert_same_rows(
        words.count_update_log(spark, site.output).read(),
        [
            ("[a@0/60000] 2", 0),
            ("[a@0/60000] 3", 1),
            ("[b@86400000/86460000] 1", 1),
            ("[a@0/60000] 4", 2),
            ("[c@60000/120000] 1", 2),
        ],
    )
    quarantine_df = read_quarantine(spark, site.output)
    assert_same_rows(quarantine_df.select("log_offset", "reason"), [(2, "null_value")])


def test_totals_are_correct_after_replaying_uncommitted_batch(spark, site):
    site.run(words.start_total_word_count, [line(0, 0, "a a b")])
    site.forget_last_commit("aggregation")
    site.run(words.start_total_word_count)
    site.run(words.start_total_word_count, [line(1, 0, "a")])
    expected = [(b"a", 2, 0), (b"b", 1, 0), (b"a", 3, 1)]
    assert_same_rows(
        words.count_record_log(spark, site.output).read(),
        [
            (word, count.to_bytes(8, "big"), batch_id)
            for word, count, batch_id in expected
        ],
    )


def test_closed_windows_are_emitted_once_and_evicted_from_state(spark, site):
    job = words.start_closed_word_count
    site.run(job, [line(0, START_MS, "a a"), line(1, START_MS + DAY_MS, "b")])
    site.run(job, [line(2, START_MS, "a")])
    closed_df = words.closed_count_log(spark, site.output).read().drop("batch")
    assert_same_rows(closed_df, [("a", START_MS, START_MS + MINUTE_MS, 2)])
    state_df = spark.read.format("statestore").load(
        f"{site.progress}/checkpoints/aggregation"
    )
    assert_same_rows(state_df.select("key.word"), [("b",)])


def test_closed_window_counts_are_within_expected_bounds(spark, awkward_data):
    rows = stream_word_count_closed(spark, awkward_data).collect()
    actual_counts = {(row.word, row.window_start): row.word_count for row in rows}
    assert len(actual_counts) == len(rows) > 0
    for word, start, min_count, max_count in run_sql(
        "closed_count_bounds", awkward_data
    )[1]:
        assert min_count <= actual_counts.pop((word, start), 0) <= max_count
    assert not actual_counts


def test_streaming_enrichment_is_correct_with_one_event_per_batch(spark, site):
    assert len(EVENTS) > COMPACTION_INTERVAL
    with site.start(
        history.start_enrichment, pace=TriggerConfig("100 milliseconds")
    ) as job:
        for event in [*EVENTS[-2:], *EVENTS[:-2]]:
            site.deliver([event])
            job.catch_up()
    assert not job.queries[0].isActive
    site.run(history.start_enrichment)

    assert_same_rows(site.enriched(), EXPECTED)
    counters_df = (
        history.open_counters(spark, site.progress)
        .filter("scope = 'device'")
        .drop("scope")
    )
    assert_same_rows(
        counters_df,
        [(0, "d1", 120_000, 2), (0, "d3", 120_000, 1), (1, "d1", 60_000, 2)],
    )
    report_paths = Path(site.output).glob("reports/batch=*/report.json")
    assert [json.loads(path.read_text())["passed"] for path in report_paths] == [
        1
    ] * len(EVENTS)


def test_stop_waits_for_in_flight_batch(site):
    site.deliver(EVENTS)
    with site.start(history.start_enrichment, pace=TriggerConfig("1 minute")) as job:
        while job.queries[0].isActive and not Path(state_path(site.progress)).exists():
            time.sleep(0.01)
    assert_same_rows(site.enriched(), EXPECTED)
    assert Path(site.progress, "checkpoints", "records", "commits", "0").exists()


def test_strict_enrichment_fails_on_bad_record_and_resumes_in_lenient_mode(spark, site):
    even_offset_events = [event._replace(offset=2 * event.offset) for event in EVENTS]
    expected = [(partition, 2 * offset, *rest) for partition, offset, *rest in EXPECTED]
    site.run(history.start_enrichment, even_offset_events[:2], strict=True)

    site.deliver(
        [*even_offset_events[2:9], *even_offset_events[10:], Record(0, 7, 0, "A", None)]
    )
    with pytest.raises(
        StreamingQueryException, match="null_value at partition 0, offset 7"
    ):
        site.run(history.start_enrichment, strict=True)
    assert_same_rows(site.enriched(), expected[:4] + expected[10:])

    site.run(history.start_enrichment)
    site.run(history.start_enrichment, even_offset_events[9:10])
    assert_same_rows(site.enriched(), expected)
    assert read_quarantine(spark, site.output).count() == 1


def test_fan_out_recovers_from_failure_between_writes(spark, site):
    site.run(history.start_fan_out, EVENTS[:5])
    with failing_once(KeyedTable, "upsert"):
        site.run(history.start_fan_out, EVENTS[5:])
    assert site.enriched().count() == len(EVENTS)

    site.run(history.start_fan_out)
    assert_same_rows(site.enriched(), EXPECTED)
    latest_df = history.last_event_table(spark, site.output).read()
    assert_same_rows(
        latest_df.select("log_partition", "log_offset"),
        [(0, 2), (0, 5), (0, 9), (1, 1)],
    )


def test_replayed_batch_does_not_duplicate_alerts(spark, site):
    limits = {"device_limit": 3, "block_limit": 4}
    site.run(history.start_burst_alerts, EVENTS, **limits)
    site.forget_last_commit()
    site.run(history.start_burst_alerts, **limits)
    alerts_df = history.burst_alert_log(spark, site.output).read()
    assert_same_rows(alerts_df.select("log_offset", "alert_key"), [(3, "d1"), (4, "A")])


def test_out_of_order_offsets_fail_job_before_writing_output(site):
    site.run(history.start_enrichment, EVENTS[3:5])
    with pytest.raises(
        StreamingQueryException, match="delivered offset 0 after offset 4"
    ):
        site.run(history.start_enrichment, EVENTS[:3])
    assert site.enriched().count() == 2


def test_replayed_batch_does_not_double_count_events(spark, site):
    site.run(devices.start_event_counts, EVENTS[:3])
    site.run(devices.start_event_counts, EVENTS[3:5])
    site.forget_last_commit()
    site.run(devices.start_event_counts)
    table = devices.event_count_table(spark, site.output, devices.BLOCK_KEYS)
    assert_same_rows(table.read().select("record_key", "count"), [("A", 4), ("B", 1)])


def test_job_rejects_incompatible_checkpoint_or_output(spark, site, tmp_path):
    site.run(devices.start_event_counts, EVENTS)
    with pytest.raises(ValueError, match="can't continue"):
        site.run(devices.start_event_counts, window_ms=HOUR_MS)
    with pytest.raises(ValueError, match="knows nothing of"):
        devices.start_event_counts(
            spark, site.source, site.output, str(tmp_path / "elsewhere")
        )


def test_silence_alert_fires_only_after_event_time_exceeds_deadline(spark, site):
    def process_event(offset, event_ms, device):
        site.run(
            devices.start_silence_alerts,
            [Record(0, offset, event_ms, "A", document(device))],
        )
        return devices.silence_alert_log(spark, site.output).read().drop("batch")

    deadline = START_MS + 6 * HOUR_MS
    site.deliver([Record(0, 0, START_MS, "A", document("quiet"))])
    assert process_event(1, deadline, "other").isEmpty()
    assert_same_rows(
        process_event(2, deadline + 1, "other"), [("quiet", START_MS, deadline)]
    )


def test_retry_filter_evicts_state_after_one_day(spark, site):
    original = Record(0, 0, 0, None, None)
    near_duplicates = [
        original._replace(offset=1, key=""),
        original._replace(offset=2, value=""),
    ]
    next_day = Record(0, 4, DAY_MS, "k", "v")
    batch = [original, *near_duplicates, original._replace(offset=3), next_day]
    site.run(copies.start_retry_filter, batch, release_every=1)
    deduplicator = RetryDeduplicator(
        spark, state_path(site.progress), DAY_MS, release_every=1
    )
    assert_same_rows(deduplicator.read().select("event_ms"), [(DAY_MS,)])

    site.run(
        copies.start_retry_filter,
        [original._replace(offset=5), next_day._replace(offset=6)],
    )
    deduplicated_df = copies.copied_log(spark, site.output).read().select("log_offset")
    assert_same_rows(deduplicated_df, [(0,), (1,), (2,), (4,), (5,)])


def test_last_seen_join_ignores_same_timestamp_update_from_earlier_batch(
    spark, site, tmp_path
):
    updates = [Record(0, 0, 10, "d", document("d")), Record(0, 1, 20, "d", None)]
    changelog = append_records(tmp_path / "changes", updates)
    for events in (
        [],
        [Record(0, n, ms, "A", document("d")) for n, ms in enumerate([10, 20, 21])],
    ):
        site.deliver(events)
        joins.start_last_seen_join(
            spark, site.source, changelog, site.output, site.progress
        ).wait()
    joined_df = joins.joined_events(spark, site.output)
    assert_same_rows(
        joined_df.select("record_key", "event_ms", "matched", "last_seen_ms"),
        [("d", 10, False, 0), ("d", 20, True, 10), ("d", 21, False, 0)],
    )


def test_latest_table_matches_reference_sql_after_many_batches(spark, awkward_data):
    log = Dataset(spark, awkward_data).log("last_seen_log")
    replay = Replay.by_offset(log, batches=COMPACTION_INTERVAL + 2)
    latest_df = open_latest_value_table(
        spark, replay.run(tables.start_latest_table)
    ).read()
    expected = [row[:3] for row in run_sql("latest_by_key", awkward_data)[1]]
    assert_same_rows(
        latest_df.select("log_partition", "record_key", "log_offset"), expected
    )


def test_live_lookups_converge_to_final_results(spark, awkward_data):
    results_df = live_state_lookup(spark, awkward_data)
    totals = dict(results_df.groupBy("batches_read").sum("word_count").collect())
    assert 0 < totals[1] < totals[2] < totals[3]

    _, counts = run_sql("stream_word_count_windowed", awkward_data)
    _, last_seen_rows = run_sql("device_last_seen_table", awkward_data)
    expected = []
    for request_id, store, key, from_ms, to_ms in run_sql(
        "distinct_requests", awkward_data
    )[1]:
        time_range = range(from_ms, to_ms + 1)
        if store == "word":
            matches = [
                count
                for word, start, _, count in counts
                if word == key and start in time_range
            ]
            expected.append((request_id, bool(matches), sum(matches), None))
        elif store == "device":
            matches = [
                ms
                for _, device, _, _, ms, *_ in last_seen_rows
                if device == key and ms in time_range
            ]
            expected.append(
                (request_id, bool(matches), None, max(matches, default=None))
            )
    final_df = results_df.filter("batches_read = 3").select(
        "request_id", "found", "word_count", "seen_ms"
    )
    assert_same_rows(final_df, expected)


def test_resumed_enrichment_splits_large_partitions_across_tasks(
    spark, site, monkeypatch
):
    monkeypatch.setattr(skew, "_SMALL_BATCH_BYTES", 0)
    monkeypatch.setattr(skew, "MAX_SORTED_ROWS", 800)
    events = [
        Record(n % 4, n, n, f"b{n % 200}", document(f"d{n % 1000}"))
        for n in range(8_000)
    ]
    site.run(history.start_enrichment, events[:4_000])
    site.run(history.start_enrichment, events[4_000:])
    expected = [(n % 4, n, n // 1000, n // 200, max(n - 1000, 0)) for n in range(8_000)]
    assert_same_rows(site.enriched(), expected)

    rows_per_file_df = (
        history.enriched_log(spark, site.output)
        .read()
        .groupBy("_metadata.file_path")
        .count()
    )
    assert rows_per_file_df.filter("count > 600").isEmpty()
