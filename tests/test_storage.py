"""Tests for outputs and state tables: atomic writes, idempotency, compaction and cleanup."""

import random
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.building import Record, append_records, document
from tests.comparing import assert_same_rows, count_shuffles
from tests.failing import failing_once
from tests.measuring import rows_moved
from tidelog.functions.times import DAY_MS
from tidelog.jobs import change_logs, words
from tidelog.operators import broadcasts
from tidelog.session import create_job_session
from tidelog.state.counts import WindowCountTable
from tidelog.state.latest import UPDATE_SCHEMA, VersionedTable
from tidelog.storage import tables
from tidelog.storage.batches import BatchLog
from tidelog.storage.folders import Folder
from tidelog.storage.outputs import write_table
from tidelog.storage.scratch import SHARED_FOLDER_SETTING, create_scratch_folder, stage
from tidelog.storage.tables import KeyedTable, SnapshotTable


def list_batch_ids(path):
    return sorted(
        int(folder.name.removeprefix("batch=")) for folder in path.glob("batch=*")
    )


def test_failed_write_preserves_existing_table(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(3), path)
    with pytest.raises(Exception, match="made-up outage"):
        write_table(
            spark.range(9).filter(F.raise_error("made-up outage").isNull()), path
        )
    assert spark.read.parquet(path).count() == 3


def test_overwrite_backs_up_existing_files(spark, tmp_path):
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "notes.txt").write_text("not ours")
    assert write_table(spark.range(3), str(tmp_path / "table")).count() == 3
    assert [file.read_text() for file in tmp_path.glob("_replaced/*/notes.txt")] == [
        "not ours"
    ]


def test_stage_writes_to_shared_folder(spark):
    files = stage(spark.range(3)).inputFiles()
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(shared_dir.removeprefix("file:") in file for file in files)


def test_scratch_folder_requires_shared_storage_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        create_scratch_folder(mock_spark)


def test_batch_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "a log"), "id bigint")
    assert log.read().isEmpty()
    for batch_id in (0, 1, 1):
        log.append(spark.range(2), batch_id)
    assert_same_rows(log.read(), [(0, 0), (1, 0), (0, 1), (1, 1)])


def test_cleanup_removes_only_snapshots_from_current_run(
    spark, tmp_path, caplog, no_readers
):
    caplog.set_level("INFO", "tidelog")
    SnapshotTable(spark, str(tmp_path), "id bigint").replace(spark.range(0), 0)
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(1, 5):
        table.replace(spark.range(batch_id), batch_id)
    assert list_batch_ids(tmp_path) == [0, 3, 4]
    assert caplog.messages == [f"no longer needed: file:{tmp_path}/batch=0"]
    assert (table.read(before=4).count(), table.read().count()) == (3, 4)


@pytest.mark.usefixtures("no_readers")
@pytest.mark.parametrize("broadcast_keys", [0, 1_000])
def test_counts_are_correct_after_replay_and_compaction(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(tables, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_KEYS", broadcast_keys)
    rng, totals = random.Random(6), Counter()
    table = WindowCountTable(spark, str(tmp_path), "key string", compact_every=2)
    for batch_id, days in enumerate([[0], [0, 1], [1, 2], [], [0], [3]]):
        increments = Counter(
            (rng.choice(["a", "b", None]), day * DAY_MS) for day in days * 3
        )
        rows = [(*key, count) for key, count in increments.items()]
        counts_df = spark.createDataFrame(
            rows, "key string, window_start bigint, count bigint"
        )
        for _ in range(2 if batch_id == 5 else 1):
            changes_df = table.add(counts_df, batch_id)
        assert_same_rows(
            changes_df, [(*k, totals[k], totals[k] + n) for k, n in increments.items()]
        )
        totals += increments
    current_df = table.read().drop("previous_count")
    assert_same_rows(current_df, [(*key, count) for key, count in totals.items()])

    assert list_batch_ids(tmp_path / "changes") == [4, 5]
    for batch_id, days in {3: (1, 2), 5: (0, 3)}.items():
        rewritten_partitions = {
            folder.name for folder in tmp_path.glob(f"base/batch={batch_id}/part=*")
        }
        assert rewritten_partitions == {f"part={day * DAY_MS}" for day in days}


def test_backlog_compaction_is_deferred_until_batches_are_small(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "SMALL_TABLE_BYTES", 20_000)
    table = WindowCountTable(spark, str(tmp_path), "key string")

    def add_batch(start, end, batch_id):
        columns = (
            "md5(string(id)) AS key",
            "id div 1000 AS window_start",
            "1L AS count",
        )
        with rows_moved(spark) as metrics:
            changes_df = table.add(
                spark.range(start, end).selectExpr(*columns), batch_id
            )
        return metrics, changes_df.groupBy("previous_count", "count").agg(F.count("*"))

    add_batch(0, 60_000, batch_id=0)
    metrics, summary_df = add_batch(59_000, 120_000, batch_id=1)
    assert metrics["written"] < 1.1 * 61_000 and metrics["shuffled"] < 3_000
    assert_same_rows(summary_df, [(1, 2, 1_000), (0, 1, 60_000)])
    for batch_id in (2, 3):
        metrics, summary_df = add_batch(59_500, 59_501, batch_id)
        assert_same_rows(summary_df, [(batch_id, batch_id + 1, 1)])
    assert max(metrics.values()) < 100


def test_small_upserts_are_merged_without_shuffling_base_table(spark, tmp_path):
    schema = "key string, amount bigint"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], compact_every=2)
    for batch_id, rows in enumerate(
        [[("a", 1), (None, 1)], [("b", 2)], [(None, 3), ("c", 3)]]
    ):
        table.upsert(spark.createDataFrame(rows, schema), batch_id)
    assert count_shuffles(table.read()) == 0
    assert_same_rows(table.read(), [("a", 1), ("b", 2), (None, 3), ("c", 3)])


def test_compaction_preserves_all_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), compact_every=1)
    updates = [
        ("idle", 1),
        ("busy", 2),
        ("busy", 9 * DAY_MS),
        ("busy", 4),
        ("busy", 99 * DAY_MS),
    ]
    for batch_id, (key, event_ms) in enumerate(updates):
        table.add(
            spark.createDataFrame([(0, key, batch_id, event_ms, False)], UPDATE_SCHEMA),
            batch_id,
        )
    for key, event_ms in updates:
        lookup_df = spark.range(1).select(
            F.lit(key).alias("record_key"), F.lit(event_ms + 1).alias("event_ms")
        )
        assert (key, event_ms) in table.versions_for(lookup_df).select(
            "record_key", "event_ms"
        ).collect()


def test_large_table_is_compacted_only_after_half_has_changed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "SMALL_TABLE_BYTES", 0)
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, amount bigint", ["id"], compact_every=1
    )
    for batch_id, num_rows in enumerate([50_000, 1, 1, 30_000, 1]):
        table.upsert(
            spark.range(num_rows).withColumn("amount", F.xxhash64("id")), batch_id
        )
    assert list_batch_ids(tmp_path / "base") == [3]
    assert table.read().count() == 50_000


def test_replace_rolls_back_when_move_fails(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path / "table"))
    with pytest.raises(Exception, match="missing"):
        Folder(spark, str(tmp_path / "table")).replace_with(
            Folder(spark, str(tmp_path / "missing"))
        )
    assert spark.read.parquet(str(tmp_path / "table")).count() == 3


def test_job_cleans_up_only_its_own_staged_data(spark, tmp_path):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    staged_df = stage(spark.range(3))
    paths_before = set(shared_dir.iterdir())
    source = append_records(tmp_path / "log", [Record(0, 0, 0, "a", "{}")])
    assert change_logs.build_latest_table(spark, source, str(tmp_path)).count() == 1
    assert set(shared_dir.iterdir()) == paths_before and staged_df.count() == 3


def test_job_config_does_not_leak_into_caller_session(spark):
    session = create_job_session(
        spark, {"spark.tidelog.example": "1", "spark.sql.shuffle.partitions": "1"}
    )
    assert session.conf.get("spark.tidelog.example") == "1"
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.tidelog.example", None) is None


def test_apply_new_changes_is_atomic_and_idempotent(spark, tmp_path):
    log_path = tmp_path / "log"
    output = str(tmp_path / "out")
    inserts = [Record(0, n, 9, key, document(key)) for n, key in enumerate("abc")]
    source = append_records(log_path, inserts)
    change_logs.apply_new_changes(spark, source, output)

    def read_stored_offsets():
        table = change_logs.open_latest_value_table(spark, output)
        return table.read().select("record_key", "log_offset")

    changes = [
        ("a", document("a")),
        ("b", None),
        ("d", document("d")),
        ("never-there", None),
    ]
    append_records(
        log_path, [Record(0, 3 + n, 1, *change) for n, change in enumerate(changes)]
    )
    with failing_once(KeyedTable, "upsert"):
        change_logs.apply_new_changes(spark, source, output)
    assert_same_rows(read_stored_offsets(), [("a", 0), ("b", 1), ("c", 2)])

    merged_df = change_logs.apply_new_changes(spark, source, output)
    actions_df = merged_df.select("record_key", "merge_action")
    assert_same_rows(
        actions_df, [("a", "update"), ("b", "delete"), ("c", "keep"), ("d", "insert")]
    )
    rerun_df = change_logs.apply_new_changes(spark, source, output)
    assert_same_rows(rerun_df.select("merge_action"), [("keep",)] * 3)
    assert_same_rows(read_stored_offsets(), [("a", 3), ("c", 2), ("d", 5)])


def test_word_count_merge_is_idempotent(spark, tmp_path):
    source = append_records(tmp_path / "log", [Record(0, 0, 0, None, "a a b")])
    output = str(tmp_path / "out")
    assert words.merge_new_word_counts(spark, source, output).count() == 2
    assert words.merge_new_word_counts(spark, source, output).isEmpty()
    counts_df = words.open_word_count_table(spark, output).read()
    assert_same_rows(counts_df.select("word", "count"), [("a", 2), ("b", 1)])
    with pytest.raises(ValueError, match="can't continue"):
        words.merge_new_word_counts(spark, source, output, window_ms=5_000)
