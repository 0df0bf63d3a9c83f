"""Tests for the CLI and the mapping between log columns and Kafka columns."""

import pytest

from tests.building import Record, append_records
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.walkthrough import EVENTS
from tidelog import cli
from tidelog.columns import LOG_COLUMNS
from tidelog.operators.exports import RECORDS_SCHEMA
from tidelog.sources import kafka
from tidelog.storage.batches import BatchLog
from tidelog.streaming.forward import order_for_kafka, read_published_stream
from tidelog.streaming.runner import TriggerConfig

LINES = [Record(0, 0, 1_000, None, "ebb and flow"), Record(0, 1, 6_000, None, "Flow")]


def test_cli_prints_help_for_every_job(capsys):
    parser = cli.build_parser()
    for name in cli.JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert f"tidelog {name}" in capsys.readouterr().out


def test_cli_runs_batch_job(spark, tmp_path):
    source = append_records(tmp_path / "log", LINES)
    cli.main(
        [
            "count-words",
            "--source",
            source,
            "--output",
            str(tmp_path),
            "--window-ms",
            "5000",
        ]
    )
    counts = spark.read.parquet(f"{tmp_path}/counts").filter("word = 'flow'")
    assert_same_rows(counts, [("flow", 0, 5_000, 1), ("flow", 5_000, 10_000, 1)])


def test_cli_runs_streaming_job(spark, tmp_path):
    source = append_records(tmp_path / "log", LINES)
    path_args = [
        "--source",
        source,
        "--output",
        f"{tmp_path}/out",
        "--progress",
        f"{tmp_path}/p",
    ]
    options = ["--every-occurrence", "--source-option", "maxFilesPerTrigger", "1"]
    cli.main(["stream-word-count", *path_args, *options])
    lines = (
        spark.read.text(f"{tmp_path}/out/updates")
        .filter("value LIKE '[flow%'")
        .select("value")
    )
    assert_same_rows(lines, [("[flow@0/60000] 1",), ("[flow@0/60000] 2",)])


def test_cli_exports_streaming_state(spark, tmp_path):
    source = append_records(tmp_path / "log", EVENTS)
    progress_args = ["--progress", f"{tmp_path}/p"]
    cli.main(
        [
            "stream-enrich",
            "--source",
            source,
            "--output",
            f"{tmp_path}/out",
            *progress_args,
        ]
    )
    cli.main(["open-counters", *progress_args, "--output", str(tmp_path)])
    counters = spark.read.parquet(f"{tmp_path}/counters").filter("log_partition = 1")
    assert_same_rows(
        counters.groupBy("scope").sum("event_count"), [("device", 2), ("block", 2)]
    )


def test_cli_runs_named_query(spark, small_data, tmp_path):
    cli.main(["query", "word_count", "--data", small_data, "--output", str(tmp_path)])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/word_count"), "word_count", small_data
    )


def test_parses_kafka_topic_uris():
    # The hosts are placeholders; no connection is made.
    options = kafka.source_options("kafka://one:9092,two:9092/lines", tasks=8)
    assert options["kafka.bootstrap.servers"] == "one:9092,two:9092"
    assert options["subscribe"] == "lines"
    with pytest.raises(ValueError, match="host:port/topic"):
        kafka.get_sink_options("kafka://one:9092")


def test_kafka_messages_round_trip_through_log_schema(spark):
    messages = spark.sql(
        "SELECT X'6B' AS key, X'FF' AS value, 't' AS topic, 3 AS partition, 7L AS offset,"
        " timestamp_millis(5) AS timestamp, 0 AS timestampType"
    )
    log = kafka.from_kafka_messages(messages)
    assert tuple(log.columns) == LOG_COLUMNS
    assert_same_rows(log.drop("record_ts"), [(7, 3, "t", "k", b"\xff")])
    assert_same_rows(kafka.to_kafka_messages(log), [(b"k", b"\xff")])


def test_updates_for_same_key_are_forwarded_in_batch_order(spark, tmp_path):
    log = BatchLog(spark, f"{tmp_path}/log", RECORDS_SCHEMA)
    for batch_id in (10, 2, 1):
        log.append(
            spark.sql(f"SELECT X'6B' AS record_key, X'{batch_id:02X}' AS record_value"),
            batch_id,
        )
    sent_messages = []
    writer = read_published_stream(
        spark, f"{tmp_path}/log", TriggerConfig()
    ).writeStream.foreachBatch(
        lambda batch_df, _: sent_messages.extend(order_for_kafka(batch_df).collect())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/p"
    ).awaitTermination()
    assert [message.value[0] for message in sent_messages] == [1, 2, 10]
