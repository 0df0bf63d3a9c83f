"""Test text exports, archiving and history corrections against hand-written expected results."""

import json
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.building import Record, append_records, generate_edge_case_tables, document
from tests.comparing import assert_matches_sql, assert_same_rows, count_shuffles
from tests.failing import failing_once
from tests.sites import line
from tidelog import cli
from tidelog.functions.times import DAY_MS
from tidelog.jobs import corrections
from tidelog.jobs.words import export_total_lines
from tidelog.operators import broadcasts
from tidelog.operators.stamping import build_lineage_meta
from tidelog.plans.dataset import Dataset
from tidelog.plans.health.queries import stream_log_archive
from tidelog.storage.tables import KeyedTable, SnapshotTable
from tidelog.streaming import archive, history, words


def read_output_text(output_dir) -> str:
    return "".join(
        file.read_text("utf-8") for file in sorted(Path(output_dir).glob("**/part-*"))
    )


def test_text_export_and_enriched_log_include_labels(spark, site):
    site.deliver(
        [Record(3, 7, 61_000, "A", document("dé\n1", count=5, meta={"own": "label"}))]
    )
    path_args = [
        "--source",
        site.source,
        "--output",
        site.output,
        "--progress",
        site.progress,
    ]
    cli.main(
        [
            "stream-enrich",
            *path_args,
            "--text",
            "--labels",
            "applicationId=a=b",
            "zone=",
        ]
    )
    assert read_output_text(f"{site.output}/lines") == (
        "Device [id=dé\n1, action=null, count=5, timestamp=61000, history=History"
        " [deviceCountInWindow=0, deviceBlockCountInWindow=0, lastSeenTimestamp=0,"
        " windowStartTime=60000], meta={partition=3, offset=7, topic=test-log,"
        " applicationId=a=b, zone=}]\n"
    )
    payload = history.enriched_log(spark, site.output).read().first().record_value
    assert json.loads(payload)["meta"]["applicationId"] == "a=b"


def test_label_cannot_override_lineage_key(spark):
    with pytest.raises(ValueError, match="offset"):
        build_lineage_meta({"offset": "0"})


def test_running_totals_are_emitted_once_per_occurrence(spark, site, tmp_path):
    site.run(words.start_total_updates, [line(0, 0, "tam Tam"), line(1, 0, "")])
    site.run(words.start_total_updates, [line(2, 0, "tam")])
    site.forget_last_commit()
    site.run(words.start_total_updates)
    output_lines = read_output_text(f"{site.output}/updates").splitlines()
    assert sorted(output_lines) == [" 1", "tam 1", "tam 2", "tam 3"]

    export_total_lines(spark, site.source, str(tmp_path / "totals"))
    assert sorted(read_output_text(tmp_path / "totals" / "lines").splitlines()) == [
        " 1",
        "tam 3",
    ]


def test_manifest_sizes_and_checksums_cover_all_records(spark, awkward_data):
    manifest_df = stream_log_archive(spark, awkward_data)
    assert_matches_sql(
        manifest_df.drop("value_checksum"), "daily_log_sizes", awkward_data
    )
    checksums = Counter()
    for log_name in ("device_log", "text_log", "last_seen_log"):
        for record in generate_edge_case_tables()[log_name]:
            day = record.ms // DAY_MS * DAY_MS
            checksums[log_name, record.partition, day] += zlib.crc32(
                record.as_row()[-1] or b""
            )
    actual_df = manifest_df.select(*manifest_df.columns[:3], "value_checksum")
    assert_same_rows(
        actual_df, [(*key, checksum) for key, checksum in checksums.items()]
    )


def test_archive_is_idempotent_replayable_and_detects_data_loss(spark, site, tmp_path):
    def start_job(spark, source, output, progress):
        return archive.start_archiving(spark, {"text": source}, output, progress)

    site.run(start_job, [line(0, -1, "ebb"), line(1, 0, None)])
    with failing_once(SnapshotTable, "replace"):
        site.run(start_job, [line(2, DAY_MS, "ebb")])
    archive.verify_archive(spark, site.output)
    site.run(start_job)
    site.forget_last_commit()
    site.run(start_job)
    manifest_df = archive.archive_manifest(spark, site.output).read()
    daily_counts_df = manifest_df.select("day_start", "record_count")
    assert_same_rows(daily_counts_df, [(-DAY_MS, 1), (0, 1), (DAY_MS, 1)])

    log_path = archive.archived_log_path(site.output, "text")
    assert_same_rows(
        export_total_lines(spark, log_path, str(tmp_path / "totals")), [("ebb 2",)]
    )
    next(Path(log_path).glob("batch=0/day_start=0/part-*")).unlink()
    with pytest.raises(
        archive.ArchiveMismatchError,
        match="text differs in partition 0 on the day from 0",
    ):
        archive.verify_archive(spark, site.output)


def test_late_event_corrects_subsequent_rows(spark, tmp_path):
    def make_event(offset, event_ms, block, device):
        return Record(
            0,
            offset,
            event_ms,
            block,
            document(device, history={"lastSeenTimestamp": 999_999}),
        )

    old_events = [
        make_event(0, 20, "A", "d"),
        make_event(1, 30, "A", "e"),
        make_event(2, 5, "B", "e"),
    ]
    old_events.append(make_event(3, 70_000, "B", "d"))
    output = str(tmp_path / "out")
    assert corrections.correct_history(
        spark, append_records(tmp_path / "old", old_events), output
    ).isEmpty()

    new_source = append_records(tmp_path / "new", [make_event(4, 10, "A", "d")])
    with failing_once(KeyedTable, "upsert"):
        corrections.correct_history(spark, new_source, output)
    assert corrections.open_history_table(spark, output).read().count() == 4
    corrections.correct_history(spark, new_source, output)
    assert corrections.correct_history(spark, new_source, output).isEmpty()
    assert_same_rows(
        corrections.open_correction_log(spark, output).read().drop("batch"),
        [
            (0, 0, "A", "d", 20, 0, 1, 0, 1, 999_999, 10),
            (0, 1, "A", "e", 30, 1, 1, 1, 2, 5, 5),
        ],
    )


def test_corrected_table_matches_full_recompute(spark, awkward_data, tmp_path):
    data = Dataset(spark, awkward_data)
    output = str(tmp_path)
    for end_positions in (data.committed("device_log"), None):
        corrections.correct_history(
            spark, data.path("device_log"), output, until=end_positions
        )
    history_df = corrections.open_history_table(spark, output).read().drop("was_seen")
    assert_matches_sql(history_df, "device_history_global", awkward_data)


def make_stored_and_new_events(spark):
    """Return 90,000 stored events, a third from one hot device, and a new event for that device."""
    stored_df = spark.range(90_000).selectExpr(
        "0L AS log_partition",
        "id AS log_offset",
        "if(id % 3 = 0, 'busy', string(id)) AS device_id",
        "'A' AS record_key",
        "id div 30 AS window_start",
    )
    return stored_df, stored_df.filter("log_offset = 0")


def test_finds_affected_rows_without_duplicates_or_shuffle(spark):
    affected_df = corrections._find_affected_rows(*make_stored_and_new_events(spark))
    assert count_shuffles(affected_df) == 0
    expected = [(n,) for n in range(90_000) if n < 30 or n % 3 == 0]
    assert_same_rows(affected_df.select("log_offset"), expected)


def test_affected_rows_of_hot_device_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_KEYS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    affected_df = corrections._find_affected_rows(*make_stored_and_new_events(session))
    sizes = [
        size
        for _, size in affected_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 30_020 and max(sizes) < 15_000
