"""Test that stored logs are replayed completely, in order and without buffering in memory."""

import pytest

from tests.building import Record, append_records, document
from tests.comparing import assert_same_rows
from tests.measuring import measure_write_execution_memory
from tests.walkthrough import RESULT_COLUMNS
from tidelog.operators.documents import decode_documents
from tidelog.operators.history import flatten_enriched
from tidelog.sources import logs
from tidelog.sources.offsets import POSITIONS_SCHEMA
from tidelog.storage.folders import Folder
from tidelog.streaming import history
from tidelog.streaming.replay import Replay


@pytest.fixture
def log(spark, tmp_path):
    """Return synthetic events for one device at offsets 0-59, in files with overlapping ranges."""
    events = [Record(0, n, n, "b", document("d")) for n in range(60)]
    for file_index in range(3):
        append_records(tmp_path, events[file_index::3])
    return logs.scan_log(spark, str(tmp_path))


def make_replay_split_at(log_df, offset: int) -> Replay:
    return Replay.around(
        log_df, log_df.sparkSession.createDataFrame([(0, offset)], POSITIONS_SCHEMA)
    )


@pytest.mark.parametrize(
    "cut",
    [Replay.by_offset, Replay.by_time, lambda log_df: make_replay_split_at(log_df, 40)],
    ids=["by offset", "by time", "around"],
)
def test_splitting_log_into_batches_uses_no_execution_memory(spark, log, cut):
    assert measure_write_execution_memory(spark, lambda: cut(log)) == 0


def test_empty_batch_produces_no_files(spark, log):
    replay = make_replay_split_at(log, 0)
    source_dir = Folder(spark, replay.sources[0])
    assert [source_dir.names("") for _ in replay.deliveries()] == [[], ["1"]]


def test_enrichment_resumes_when_batches_exceed_size_limit(spark, log, monkeypatch):
    monkeypatch.setattr(logs, "BATCH_BYTES_PER_CORE", 1)
    output = make_replay_split_at(log, 40).run(history.start_enrichment)
    events_df = flatten_enriched(
        decode_documents(history.enriched_log(spark, output).read())
    )
    expected = [(0, n, n, n, max(n - 1, 0)) for n in range(60)]
    assert_same_rows(events_df.select(*RESULT_COLUMNS), expected)
