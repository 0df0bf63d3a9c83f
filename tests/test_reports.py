"""Test each report's boundary conditions against hand-computed results."""

import pytest

from tests.building import Record, document, write_data_dir
from tests.comparing import assert_same_rows
from tidelog.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from tidelog.plans.catalog import discover_queries


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query on logs of (time, key, value) in offset order."""

    def run_query(name, read_commits=(), **logs):
        tables = {
            log_name: [
                Record(0, offset, *record) for offset, record in enumerate(records)
            ]
            for log_name, records in logs.items()
        }
        data_dir = write_data_dir(tmp_path, read_commits=list(read_commits), **tables)
        return discover_queries()[name](spark, data_dir)

    return run_query


def make_event(event_ms, device="d", block="A", **fields):
    return event_ms, block, document(device, **fields)


def test_gap_of_exactly_30_minutes_does_not_split_session(report):
    log = [
        make_event(0),
        make_event(1_800_000, block="B"),
        make_event(3_600_001),
        make_event(3_600_001),
    ]
    expected = [("d", 0, 1_800_000, 2, 2), ("d", 3_600_001, 3_600_001, 2, 1)]
    assert_same_rows(report("device_sessions", device_log=log), expected)


def test_trailing_window_includes_start_and_excludes_ties(report):
    log = [
        make_event(0),
        make_event(0),
        make_event(60_000),
        make_event(60_001),
        make_event(60_001, "e"),
    ]
    counts_df = report("device_trailing_counts", device_log=log)
    expected = [(0, 0, 0), (1, 0, 0), (2, 2, 2), (3, 1, 1), (4, 0, 1)]
    assert_same_rows(
        counts_df.select("log_offset", "device_count", "block_count"), expected
    )


def test_spike_requires_ten_events_and_one_sixth_of_previous_hour_count(report):
    cases = {
        "even": (60, 10, 60),
        "over": (61, 10, 60),
        "past": (61, 10, 61),
        "few": (0, 9, 60),
    }
    log = [
        make_event(minute * MINUTE_MS, block=block)
        for block, (baseline_count, spike_count, spike_minute) in cases.items()
        for minute in [0] * baseline_count + [spike_minute] * spike_count
    ]
    spikes_df = report("block_spikes", device_log=log).filter("window_start > 0")
    assert_same_rows(
        spikes_df,
        [("even", HOUR_MS, 10, 60, 1), ("past", HOUR_MS + MINUTE_MS, 10, 0, 1)],
    )


def test_clock_drift_uses_lower_median_and_counts_drift_over_one_minute(report):
    log = [
        make_event(100_000, timestamp=payload_ms)
        for payload_ms in (0, 39_999, 40_000, 160_000, 160_001)
    ]
    expected = [("d", 4, -60_001, -60_000, 60_001, 2)]
    assert_same_rows(report("payload_clock_drift", device_log=log), expected)


def test_trending_word_requires_five_occurrences_and_twice_previous_hour_count(report):
    log = [
        (0, None, "a a b b"),
        (HOUR_MS, None, "a " * 6 + "b " * 5 + "c " * 5 + "d " * 4),
    ]
    log.append((3 * HOUR_MS, None, "a " * 5))
    expected = [(HOUR_MS, 1, "c", 5, 0, 5.0), (HOUR_MS, 2, "a", 6, 2, 2.0)]
    expected.append((3 * HOUR_MS, 1, "a", 5, 0, 5.0))
    assert_same_rows(report("trending_words", text_log=log), expected)


def test_top_words_limits_to_ten_and_breaks_ties_by_code_point(report):
    df = report(
        "top_words_per_window",
        text_log=[(HOUR_MS - 1, None, "?k j i h g f e d c b a k")],
    )
    expected = [(0, rank, word, 1, 1 / 12) for rank, word in enumerate("abcdefghi", 2)]
    assert_same_rows(df, [(0, 1, "k", 2, 2 / 12), *expected])


def test_word_is_new_in_earliest_hour_regardless_of_arrival_order(report):
    growth_df = report(
        "vocabulary_growth",
        text_log=[(HOUR_MS, None, "a b b"), (HOUR_MS - 1, None, "a")],
    )
    assert_same_rows(growth_df, [(0, 1, 1, 1, 1), (HOUR_MS, 3, 2, 1, 2)])


def test_version_superseded_at_same_timestamp_has_empty_validity_interval(report):
    log = [(9, "d", "{}"), (5, "d", "{}"), (5, "d", "{}"), (7, "d", None)]
    versions_df = report("last_seen_versions", last_seen_log=log)
    actual_df = versions_df.select(
        "log_offset", "valid_from_ms", "valid_to_ms", "ended_by"
    )
    assert_same_rows(
        actual_df, [(1, 5, 5, "update"), (2, 5, 7, "delete"), (0, 9, None, None)]
    )


def test_compaction_drops_tombstone_exactly_one_day_old(report):
    log = [
        (DAY_MS, "kept", "{}"),
        (0, "kept", "{ }"),
        (0, "old", None),
        (1, "young", "null"),
    ]
    expected = [(0, 1, "kept", 0, False, 3), (0, 3, "young", 1, True, 4)]
    assert_same_rows(report("last_seen_compaction", last_seen_log=log), expected)


def test_device_is_silent_after_exactly_six_hours(report):
    log = [
        make_event(6 * HOUR_MS, "now"),
        make_event(1, "nearly"),
        make_event(0),
        make_event(0, block="B"),
    ]
    assert_same_rows(
        report("silent_devices", device_log=log), [("d", 0, "B", None, 6 * HOUR_MS)]
    )


def test_block_moves_are_ordered_by_event_time_then_offset(report):
    log = [make_event(9), make_event(5), make_event(5, block="a"), make_event(9)]
    expected = [(0, 2, "d", 5, "A", "a", 0, False), (0, 0, "d", 9, "a", "A", 4, False)]
    assert_same_rows(report("device_block_moves", device_log=log), expected)


def test_hourly_window_end_is_exclusive(report):
    log = [
        make_event(HOUR_MS),
        make_event(HOUR_MS, "e"),
        make_event(HOUR_MS + MINUTE_MS),
        make_event(HOUR_MS - 1),
    ]
    expected = [("A", 0, 1, 1, 1, 1), ("A", HOUR_MS, 3, 2, 1, 2)]
    assert_same_rows(report("block_activity_hourly", device_log=log), expected)


def test_invalid_records_and_timestamp_ties_do_not_make_events_late(report):
    log = [
        (99, "A", None),
        make_event(5, block="B"),
        make_event(5),
        make_event(4, block="B"),
        make_event(6),
    ]
    assert_same_rows(
        report("partition_health", device_log=log), [(0, 5, 4, 1, 1, "A", 2)]
    )


def test_window_expires_exactly_at_retention_boundary(report):
    log = [make_event(0), make_event(5 * MINUTE_MS), make_event(1, "e")]
    expected = [
        (1, 1, 0, 1),
        (5, 1, 0, 1),
        (60, 0, 0, 0),
        (360, 0, 0, 0),
        (1_440, 0, 0, 0),
    ]
    assert_same_rows(report("retention_tradeoff", device_log=log), expected)


def test_backlog_includes_record_at_committed_offset(report):
    commits = [("text_log", 0, 1, 0), ("text_log", 0, 0, 9)]
    backlog_df = report(
        "restart_backlog", commits, text_log=[(1, None, ""), (7, None, None)]
    )
    assert_same_rows(backlog_df, [("text_log", 0, 1, 2, 1, 7)])


def test_reconciliation_treats_equal_timestamps_as_current(report):
    events = [make_event(5, device) for device in ("same", "behind", "deleted")]
    changelog = [
        (5, "same", "{}"),
        (4, "behind", "{}"),
        (9, "deleted", None),
        (1, "other", "{}"),
    ]
    actual_df = report(
        "last_seen_reconcile", device_log=events, last_seen_log=changelog
    )
    expected = {
        "same": "current",
        "behind": "stale",
        "deleted": "missing",
        "other": "orphan",
    }
    assert_same_rows(actual_df.select("device_id", "status"), list(expected.items()))


def test_unknown_fields_are_counted_only_at_document_and_history_levels(report):
    log = [
        make_event(3, x={"y": 1}, meta={"z": "1"}),
        make_event(8, x=None, history={"id": 1}),
    ]
    expected = [("document", "x", 2, 3, 8), ("history", "id", 1, 8, 8)]
    assert_same_rows(report("unknown_field_census", device_log=log), expected)
