"""Test batch history enrichment rules and the guarantees of the batch jobs."""

import pytest

from tests.building import Record, append_records, create_log_df
from tests.comparing import assert_same_rows
from tests.failing import failing_once
from tests.measuring import rows_moved
from tests.walkthrough import EVENTS, EXPECTED, RESULT_COLUMNS
from tidelog.jobs import history as jobs
from tidelog.jobs.quarantine import RecordCounter, read_quarantine
from tidelog.operators import broadcasts
from tidelog.operators.history import (
    NEVER_EXPIRE,
    CounterWindows,
    flatten_enriched,
    with_history,
)
from tidelog.operators.skew import HOT_GROUP_ROWS_SETTING
from tidelog.operators.validation import get_valid_records, validate_events
from tidelog.storage.scratch import stage
from tidelog.storage.tables import KeyedTable

# The value is deliberately invalid JSON.
BAD_RECORD = Record(1, 9, 0, "C", "oops")


def compute_history(spark, windows):
    return with_history(
        get_valid_records(validate_events(create_log_df(spark, reversed(EVENTS)))),
        windows,
    )


def select_result_columns(documents_df):
    return flatten_enriched(documents_df).select(*RESULT_COLUMNS)


def test_history_matches_walkthrough(spark, any_slices):
    assert_same_rows(
        compute_history(spark, CounterWindows()).select(*RESULT_COLUMNS), EXPECTED
    )


def test_history_matches_walkthrough_above_broadcast_limit(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr(broadcasts, "MAX_SMALL_ROWS", 0)
    spark.conf.set(HOT_GROUP_ROWS_SETTING, "2")
    assert_same_rows(
        compute_history(spark, CounterWindows()).select(*RESULT_COLUMNS), EXPECTED
    )


def test_skewed_partitions_shuffle_events_about_twice(spark, tiny_slices):
    spark.conf.set(HOT_GROUP_ROWS_SETTING, "3000")
    events_df = spark.range(100_000).selectExpr(
        "id % 16 AS log_partition",
        "id AS log_offset",
        "id * 100 - if(id % 13 = 0, 200000, 0) AS event_ms",
        "string(pmod(hash(id), 300)) AS record_key",
        "string(if(id % 3 = 0, -1, pmod(hash(id), 9000))) AS device_id",
        "named_struct('last_seen_ms', 0L) AS history",
    )
    with rows_moved(spark) as row_counts:
        sliced_df = stage(with_history(events_df))
    assert row_counts["shuffled"] < 2.1 * 100_000
    spark.conf.set(HOT_GROUP_ROWS_SETTING, "1000000")
    assert sliced_df.exceptAll(
        with_history(events_df).select(sliced_df.columns)
    ).isEmpty()


def test_late_events_are_counted_when_windows_never_expire(spark):
    df = compute_history(spark, CounterWindows(retention_ms=NEVER_EXPIRE))
    late_df = df.filter("log_offset IN (6, 7)").select(
        "device_count", "block_count", "expired"
    )
    assert_same_rows(late_df, [(4, 4, False), (5, 5, False)])


def test_retention_cannot_be_shorter_than_the_window():
    with pytest.raises(ValueError, match="at least the window size"):
        CounterWindows(60_000, 1_000)


def test_backfill_is_idempotent(spark, tmp_path):
    source = append_records(tmp_path / "log", [*EVENTS, BAD_RECORD])
    output = str(tmp_path / "out")
    for _ in range(2):
        jobs.backfill_history(spark, source, output)
    enriched_df = spark.read.parquet(f"{output}/enriched")
    assert_same_rows(select_result_columns(enriched_df), EXPECTED)
    lineage = {"topic": "test-log", "partition": "0", "offset": "9"}
    assert enriched_df.filter("log_offset = 9").first().meta == lineage
    assert read_quarantine(spark, output).count() == 1


def test_count_check_fails_on_missing_records(spark):
    counter = RecordCounter()
    counter.watch(spark.range(5)).collect()
    counter.check(spark.range(3), spark.range(2))
    with pytest.raises(RuntimeError, match="read 5 records"):
        counter.check(spark.range(3), spark.range(1))


def test_reingest_fails_on_malformed_record(spark, tmp_path):
    source = append_records(tmp_path / "log", [*EVENTS, BAD_RECORD])
    with pytest.raises(Exception, match="partition 1, offset 9 is malformed"):
        jobs.reingest_enriched_log(spark, source, str(tmp_path / "out"))
    assert not (tmp_path / "out" / "latest").exists()


def test_incremental_run_needs_only_state_and_new_records(spark, tmp_path):
    output = str(tmp_path / "out")
    jobs.enrich_new_records(spark, append_records(tmp_path / "old", EVENTS[:4]), output)
    new_source = append_records(tmp_path / "new", EVENTS[4:])
    assert_same_rows(
        select_result_columns(jobs.enrich_new_records(spark, new_source, output)),
        EXPECTED[4:],
    )

    assert jobs.enrich_new_records(spark, new_source, output).isEmpty()
    assert_same_rows(
        select_result_columns(spark.read.parquet(f"{output}/enriched")), EXPECTED
    )


def test_failed_incremental_run_recovers_after_new_records_arrive(spark, tmp_path):
    source = append_records(tmp_path / "log", EVENTS[:6])
    output = str(tmp_path / "out")
    with failing_once(KeyedTable, "upsert"):
        jobs.enrich_new_records(spark, source, output)
    append_records(tmp_path / "log", EVENTS[6:])
    jobs.enrich_new_records(spark, source, output)
    assert_same_rows(
        select_result_columns(spark.read.parquet(f"{output}/enriched")), EXPECTED
    )
