"""Encode and decode the text and binary export formats for word counts and events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions import wire
from tidelog.operators.stamping import LINEAGE_LABELS

LINES_SCHEMA = "line string"
RECORDS_SCHEMA = "record_key binary, record_value binary"


def encode_count_lines(counts: DataFrame, count_col: str, window_ms: int) -> DataFrame:
    """Format each row's `word`, window bounds and count as a text `line`."""
    start = F.col("window_start")
    line = wire.format_count_line(
        F.col("word"), start, start + window_ms, F.col(count_col)
    )
    return counts.select(line.alias("line"))


def decode_count_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line`, adding `word`, `window_start`, `window_end` and `word_count`."""
    return lines.select("*", *wire.parse_count_line("line"))


def encode_total_lines(counts: DataFrame, count_col: str) -> DataFrame:
    """Format each row as a `line` of the form `<word> <count>`."""
    return counts.select(F.concat_ws(" ", "word", count_col).alias("line"))


def decode_total_lines(lines: DataFrame, count_col: str) -> DataFrame:
    """Parse the output of `encode_total_lines` into `word` and a count column, keeping `line`."""
    count = F.substring_index("line", " ", -1).cast("bigint")
    return lines.select(
        F.substring_index("line", " ", 1).alias("word"), count.alias(count_col), "line"
    )


def encode_event_lines(documents: DataFrame) -> DataFrame:
    """Format each enriched document as a human-readable `line`, listing lineage labels first."""
    history, meta = F.col("history"), F.col("meta")
    extra_keys = F.filter(F.map_keys(meta), lambda name: ~name.isin(*LINEAGE_LABELS))
    labels = F.transform(
        F.concat(F.lit(list(LINEAGE_LABELS)), extra_keys),
        lambda name: wire.format_field(name, meta[name]),
    )
    line = wire.format_record(
        "Device",
        id=F.col("device_id"),
        action=F.col("device_action"),
        count=F.col("payload_count"),
        timestamp=F.col("payload_ms"),
        history=wire.format_record(
            "History",
            deviceCountInWindow=history["device_count"],
            deviceBlockCountInWindow=history["block_count"],
            lastSeenTimestamp=history["last_seen_ms"],
            windowStartTime=history["window_start"],
        ),
        meta=F.concat(F.lit("{"), F.array_join(labels, ", "), F.lit("}")),
    )
    return documents.select(line.alias("line"))


def encode_count_records(counts: DataFrame) -> DataFrame:
    """Encode binary records with `word` as the key and `word_count` as the value."""
    return counts.select(
        F.col("word").cast("binary").alias("record_key"),
        wire.encode_long("word_count").alias("record_value"),
    )


def decode_count_records(records: DataFrame) -> DataFrame:
    """Decode the output of `encode_count_records`, adding `word` and `word_count`."""
    return records.withColumns(
        {
            "word": F.col("record_key").cast("string"),
            "word_count": wire.decode_long("record_value"),
        }
    )


def encode_window_count_records(counts: DataFrame) -> DataFrame:
    """Encode binary records keyed by `word` and `window_start`, with `word_count` as the value."""
    return counts.select(
        wire.encode_windowed_key(F.col("word"), F.col("window_start")).alias(
            "record_key"
        ),
        wire.encode_long("word_count").alias("record_value"),
    )


def decode_window_count_records(records: DataFrame) -> DataFrame:
    """Decode `encode_window_count_records` output, adding `word`, `window_start` and `word_count`."""
    word, start = wire.decode_windowed_key(F.col("record_key"))
    return records.withColumns(
        {
            "word": word,
            "window_start": start,
            "word_count": wire.decode_long("record_value"),
        }
    )
