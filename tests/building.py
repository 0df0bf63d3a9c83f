"""Builders for small test logs and data directories. All data is synthetic."""

import json
import random
import time
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tidelog.functions.times import DAY_MS, HOUR_MS, MINUTE_MS

# Midnight UTC, so that windows of every size align with this timestamp.
START_MS = 20_000 * DAY_MS

_INSTANT = pa.timestamp("us", "UTC")
_LOG_SCHEMA = {
    "log_offset": pa.int64(),
    "log_partition": pa.int64(),
    "topic": pa.string(),
    "record_ts": _INSTANT,
    "record_key": pa.string(),
    "record_value": pa.binary(),
}
_SCHEMAS = {
    "device_log": _LOG_SCHEMA,
    "text_log": _LOG_SCHEMA,
    "last_seen_log": _LOG_SCHEMA,
    "lookup_requests": {
        "request_id": pa.int64(),
        "store_name": pa.string(),
        "lookup_key": pa.string(),
        "from_ts": _INSTANT,
        "to_ts": _INSTANT,
    },
    "read_commits": {
        "log_name": pa.string(),
        "log_partition": pa.int64(),
        "next_offset": pa.int64(),
        "commit_ts": _INSTANT,
    },
    "events": {
        "event_id": pa.int64(),
        "ts": pa.timestamp("us"),
        "user_id": pa.int64(),
        "event_type": pa.string(),
    },
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
}


class Record(NamedTuple):
    partition: int
    offset: int
    ms: int
    key: str | None
    value: str | bytes | None
    micros: int = 0

    def as_row(self) -> tuple:
        value = self.value.encode() if isinstance(self.value, str) else self.value
        timestamp_us = self.ms * 1000 + self.micros
        return self.offset, self.partition, "test-log", timestamp_us, self.key, value


def document(device_id: str | None, **fields: object) -> str:
    return json.dumps({"id": device_id, **fields})


def create_log_df(spark: SparkSession, records: Iterable[Record]) -> DataFrame:
    return spark.createDataFrame(
        _build_arrow_table(_LOG_SCHEMA, [record.as_row() for record in records])
    )


def create_log_df_from_values(
    spark: SparkSession, values: Iterable[str | bytes | None]
) -> DataFrame:
    """Create a single-partition log with sequential offsets starting at 0."""
    return create_log_df(
        spark,
        (
            Record(0, offset, START_MS, "k", value)
            for offset, value in enumerate(values)
        ),
    )


def append_records(log_dir: Path, records: Iterable[Record]) -> str:
    """Atomically add one Parquet file to a log directory and return the directory path."""
    log_dir.mkdir(parents=True, exist_ok=True)
    filename = f"{len(list(log_dir.iterdir()))}.parquet"
    pq.write_table(
        _build_arrow_table(_LOG_SCHEMA, [record.as_row() for record in records]),
        log_dir / f".{filename}",
    )
    # File streams order files by modification time, which has millisecond resolution.
    time.sleep(0.01)
    (log_dir / f".{filename}").rename(log_dir / filename)
    return str(log_dir)


def write_data_dir(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every table of a data directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in _SCHEMAS.items():
        rows = [
            row.as_row() if isinstance(row, Record) else row
            for row in tables.get(name, [])
        ]
        pq.write_table(_build_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate tables with hot keys, duplicates, late data, sparse offsets and malformed values.

    Timestamps include ties, and fall on and next to the boundaries of windows, sessions, inactivity
    gaps and grace periods.
    """
    rng = random.Random(seed)
    device_ids = ["hot"] * 6 + ["", "d1", "D1", " d1", "dé", "設備", "7"]
    device_ids += [f"d{n}" for n in range(2, 9)]
    block_keys = ["hot"] * 3 + ["", "b1", "B1", "b1 ", "🙂", "～", None]
    words = ["the"] * 5 + [
        "The",
        "ÉTÉ",
        "e\u0301te\u0301",
        "ночь",
        "中文",
        "a_b",
        "3",
        "it's",
    ]
    # Deliberately malformed payloads.
    malformed_values = [
        None,
        "null",
        "",
        "{",
        "[]",
        "{'id':'d1'}",
        b'{"id":"\xff"}',
        '{"id":"d1","count":"x"}',
    ]

    def generate_device_value() -> str | bytes | None:
        if rng.random() < 0.06:
            return rng.choice(
                [*malformed_values, '{"ID":"d1"}', '{"id":7,"count":-2.5} end']
            )
        optional_fields = {
            "action": rng.choice(["ping", "denied", "", None, 'a"\\\t']),
            "count": rng.choice([1, "4", 2**60 + 1, None]),
            "timestamp": rng.choice(
                [0, START_MS // 1000, START_MS + rng.randrange(9) * MINUTE_MS]
            ),
            "history": rng.choice([None, {}, {"lastSeenTimestamp": 42, "origin": "x"}]),
            "meta": rng.choice(
                [None, {}, {"a": None, "a-b": 1, "countInTimeWindow": "0"}]
            ),
            "battery": rng.choice([None, {"id": "inner"}]),
        }
        return document(
            rng.choice(device_ids),
            **dict(rng.sample(sorted(optional_fields.items()), 3)),
        )

    def generate_text_value() -> str | bytes | None:
        if rng.random() < 0.2:
            return rng.choice([None, "", " ", "?!", b"the\xffend", "🙂 the\n"])
        return rng.choice(["", "", ", "]) + " ".join(
            rng.choices(words, k=rng.randint(1, 9))
        )

    def generate_changelog_value() -> str | bytes | None:
        return (
            rng.choice([None, " null "])
            if rng.random() < 0.3
            else generate_device_value()
        )

    logs = {
        "device_log": _generate_edge_case_log(
            rng, 600, block_keys, generate_device_value
        ),
        "text_log": _generate_edge_case_log(
            rng, 240, [None, "sender"], generate_text_value
        ),
        "last_seen_log": _generate_edge_case_log(
            rng, 150, [*device_ids[2:], "only-here", None], generate_changelog_value
        ),
    }
    commits = [
        (name, record.partition, record.offset + rng.randrange(2), 0)
        for name, log in logs.items()
        for record in rng.sample(log, 4)
        if record.partition != 2
    ]

    def generate_time_bound() -> int | None:
        timestamp_ms = rng.choice(
            logs["device_log"] + logs["text_log"]
        ).ms + rng.choice([-1, 0, 1])
        minute_start_ms = timestamp_ms // MINUTE_MS * MINUTE_MS
        return rng.choice(
            [None, timestamp_ms * 1000 + rng.choice([0, 999]), minute_start_ms * 1000]
        )

    keys_by_store = {
        "word": ["the", "The", "", "s", None],
        "block": block_keys,
        "device": [*device_ids, None],
    }
    requests = [
        (
            request_id,
            store,
            rng.choice(keys_by_store.get(store, ["the"])),
            generate_time_bound(),
            generate_time_bound(),
        )
        for request_id, store in enumerate([*keys_by_store, "Word", None] * 40)
    ]
    events = [
        (
            rng.randrange(6),
            rng.choice(
                [None, *((START_MS + n * 8 * HOUR_MS) * 1000 + n for n in range(-1, 6))]
            ),
            rng.choice([1, 1, 2, 3, None]),
            rng.choice(["view", "view", "View", "", None]),
        )
        for _ in range(200)
    ]
    return {
        **logs,
        "read_commits": commits
        + commits[:2]
        + [("other", 0, 2**50, 0), ("text_log", 99, 1, 0)],
        "lookup_requests": requests + requests[:9],
        "events": events + [(1, START_MS * 1000, 1, "view")] * 80,
        "documents": list(
            enumerate([None, "", "...", " It's the END", "the end", "the end"])
        ),
    }


def _generate_edge_case_log(
    rng: random.Random,
    min_records: int,
    keys: list,
    value_factory: Callable[[], str | bytes | None],
) -> list[Record]:
    records: list[Record] = []
    now_ms = START_MS
    offsets = {0: 0, 1: 0, 2: 2**33}
    while len(records) < min_records:
        if rng.random() < 24 / min_records:
            now_ms += rng.choice(
                [MINUTE_MS, MINUTE_MS, 30 * MINUTE_MS, 6 * HOUR_MS, 12 * HOUR_MS]
            )
        lateness_ms = rng.choice(
            [0] * 12 + [MINUTE_MS, 6 * HOUR_MS, DAY_MS - MINUTE_MS, DAY_MS]
        )
        timestamp_ms = (
            now_ms - lateness_ms + rng.choice([0, 0, 1, 5_000, MINUTE_MS - 1])
        )
        partition = rng.choice([0, 0, 1, 2])
        record = Record(
            partition,
            0,
            timestamp_ms,
            rng.choice(keys),
            value_factory(),
            rng.choice([0, 0, 999]),
        )
        for _ in range(
            min_records // 5 if len(records) == 0 else rng.choice([1] * 9 + [2])
        ):
            offsets[partition] += rng.choice([1] * 30 + [7, 2**20])
            records.append(record._replace(offset=offsets[partition]))
        if rng.random() < 0.05:
            duplicate = rng.choice(records)
            offsets[duplicate.partition] += 1
            records.append(duplicate._replace(offset=offsets[duplicate.partition]))
    rng.shuffle(records)
    return records


def _build_arrow_table(schema: dict[str, pa.DataType], rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
