"""Tests for device document decoding and encoding. Inputs are synthetic, many malformed by design."""

import json
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.building import Record, append_records, document, create_log_df_from_values
from tests.comparing import assert_same_rows, run_sql_as_dicts
from tidelog.jobs import documents as jobs
from tidelog.jobs.quarantine import read_quarantine
from tidelog.operators.documents import (
    DOCUMENT_COLUMNS,
    decode_documents,
    decode_published,
    encode_documents,
)
from tidelog.operators.stamping import add_record_metadata
from tidelog.plans.documents.queries import device_normalize, stream_device_normalize
from tidelog.sources.logs import read_events, scan_log

EXPECTED_STATUSES = {
    None: "null_value",
    " null\n": "null_value",
    "{}": "ok",
    '\t{"id":"a"} and } more': "ok",
    '{"ID":{"id":[]},"_unparsed":"x"}': "ok",
    '{"history":"none","history":{},"meta":[],"meta":null}': "ok",
    '{"count":9223372036854775807.9,"timestamp":"-9223372036854775808"}': "ok",
    '{"count":1e-999999999}': "ok",
    "": "malformed",
    " ": "malformed",
    "7": "malformed",
    '[{"id":"a"}]': "malformed",
    "{'id':'a'}": "malformed",
    '{"id":"a",}': "malformed",
    '{"id":"a"': "malformed",
    '{"id":{"a":1}}': "malformed",
    '{"x":NaN}': "malformed",
    '{"x":01.5}': "malformed",
    '{"count":true}': "malformed",
    '{"count":"5.0"}': "malformed",
    '{"count":" 5"}': "malformed",
    '{"count":""}': "malformed",
    '{"count":9223372036854775808}': "malformed",
    '{"count":1e999999999}': "malformed",
    '{"history":""}': "malformed",
    '{"history":"{}"}': "malformed",
    '{"history":{"deviceCountInWindow":2147483648}}': "malformed",
    '{"meta":{"k":[]}}': "malformed",
    b'{"id":"\xff"}': "malformed",
    b'{"other":"\xed\xa0\x80"}': "malformed",
    b'{"id":"\xc0\xa2"}': "malformed",
}

HISTORY_FIELD_BITS = {
    "deviceCountInWindow": 32,
    "deviceBlockCountInWindow": 32,
    "lastSeenTimestamp": 64,
    "windowStartTime": 64,
}


class RawJsonNumber(str):
    """The unparsed source text of a JSON number."""


def reference_decode(text: str) -> tuple:
    """Return the expected status and document columns for a text using Python's JSON parser."""

    def reject(value):
        raise ValueError(value)

    def parse_string(value):
        if isinstance(value, bool):
            return json.dumps(value)
        return value if value is None or isinstance(value, str) else reject(value)

    def parse_integer(value, bits=64):
        if value is None:
            return 0
        integer_match = isinstance(value, str) and re.fullmatch(r"[-+]?[0-9]+", value)
        number = (
            int(Decimal(value))
            if integer_match or isinstance(value, RawJsonNumber)
            else reject(value)
        )
        return (
            number if -(2 ** (bits - 1)) <= number < 2 ** (bits - 1) else reject(value)
        )

    def parse_object(value, convert):
        if value is None:
            return None
        return convert(value) if isinstance(value, dict) else reject(value)

    parser = json.JSONDecoder(
        parse_int=RawJsonNumber, parse_float=RawJsonNumber, parse_constant=reject
    )
    try:
        parsed, _ = parser.raw_decode(text.lstrip())
        if not isinstance(parsed, dict):
            reject(parsed)
        return (
            "ok",
            *(parse_string(parsed.get(name)) for name in ("id", "action")),
            *(parse_integer(parsed.get(name)) for name in ("count", "timestamp")),
            parse_object(
                parsed.get("history"),
                lambda history: tuple(
                    parse_integer(history.get(n), b)
                    for n, b in HISTORY_FIELD_BITS.items()
                ),
            ),
            parse_object(
                parsed.get("meta"),
                lambda meta: {k: parse_string(v) for k, v in meta.items()},
            ),
        )
    except ValueError:
        return ("malformed", *[None] * len(DOCUMENT_COLUMNS))


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(5)
    numbers = ["0", "-0", "7", "-2.50", "1e3", "1.25E+2", "-0.0", "9007199254740993.5"]
    numbers += ["4294967296", '"12"', '"-3"', r'"\u0031"', "null"]
    non_numbers = [
        "true",
        '""',
        '"a"',
        '"{x"',
        '"[]"',
        '"#1.5"',
        '"\'"',
        r'"\u007b"',
        r'"\"k\":1.0\\"',
    ]
    non_numbers += ['"é🙂"', '"t:-0"', '["a",":1.5"]', '{"id":2.0}']

    def generate_object(names, make_value):
        keys = rng.choices(names, k=rng.randrange(5))
        return (
            "{"
            + ", ".join(f'"{n}"{rng.choice([":", " : "])}{make_value(n)}' for n in keys)
            + "}"
        )

    def generate_value(name):
        if name == "history" and rng.random() < 0.8:
            return generate_object([*HISTORY_FIELD_BITS, "other"], generate_value)
        if name == "meta" and rng.random() < 0.8:
            return generate_object(["a", "b", "#", ":1.5", ""], generate_value)
        use_number = (
            name in ("count", "timestamp", *HISTORY_FIELD_BITS) and rng.random() < 0.9
        )
        return rng.choice(numbers if use_number else numbers + non_numbers)

    def corrupt(text):
        index = rng.randrange(len(text))
        return (
            text[:index]
            + rng.choice(["", '"', ",", ":", "\\", "."])
            + text[index + 1 :]
        )

    names = [
        "id",
        "action",
        "count",
        "timestamp",
        "history",
        "meta",
        "other",
        r"\u0069d",
    ]
    texts = (generate_object(names, generate_value) for _ in range(count))
    return [corrupt(text) if rng.random() < 0.25 else text for text in texts]


def generate_near_fast_path_texts(count: int) -> list[str]:
    """Generate typical producer JSON with duplicate keys, similar field names and minor errors."""
    rng = random.Random(8)
    strings = [
        '""',
        '"a"',
        '"id"',
        '"id:"',
        '","',
        '"}"',
        '"{"',
        '"#1"',
        '"null"',
        '" é🙂\ufffd"',
    ]
    integers = ["0", "-0", "7", "-12", "9" * 9, "9" * 10, "9" * 18, "9" * 19, "01", "-"]
    names = [
        "id",
        "action",
        "count",
        "timestamp",
        "history",
        "meta",
        "other",
        "ID",
        "xid",
        "id ",
    ]

    def format_object(fields):
        colon, comma = rng.choice([(":", ","), (": ", ", ")])
        return (
            "{" + comma.join(f'"{name}"{colon}{value}' for name, value in fields) + "}"
        )

    def generate_value(name):
        if rng.random() < 0.15:
            return "null"
        if name == "history":
            return format_object(
                (field, rng.choice(integers[:6])) for field in HISTORY_FIELD_BITS
            )
        if name in ("meta", "other"):
            labels = rng.choices(["a", "b"] * 9 + names, k=rng.randrange(4))
            return format_object((label, rng.choice(strings)) for label in labels)
        return rng.choice(integers if name in ("count", "timestamp") else strings)

    suffixes = [""] * 20 + [' "id":"after"', "}", "\n"]
    return [
        format_object(
            (name, generate_value(name))
            for name in rng.choices(names, k=rng.randrange(7))
        )
        + rng.choice(suffixes)
        for _ in range(count)
    ]


def collect_decoded_rows(decoded_df):
    rows = sorted(
        decoded_df.select("log_offset", "status", *DOCUMENT_COLUMNS).collect()
    )
    return [tuple(row)[1:] for row in rows]


def test_decode_status_for_edge_case_values(spark):
    rows = collect_decoded_rows(
        decode_documents(create_log_df_from_values(spark, EXPECTED_STATUSES))
    )
    assert {
        value: row[0] for value, row in zip(EXPECTED_STATUSES, rows)
    } == EXPECTED_STATUSES


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_random_documents_match_reference_decoder(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    texts = generate_random_texts(6_000) + generate_near_fast_path_texts(6_000)
    for text, row in zip(
        texts,
        collect_decoded_rows(
            decode_documents(create_log_df_from_values(session, texts))
        ),
    ):
        assert row == reference_decode(text), text


def test_encoding_round_trip_is_lossless(spark):
    valid_df = decode_documents(
        create_log_df_from_values(spark, generate_random_texts(2_000))
    ).filter("status = 'ok'")
    log = encode_documents(valid_df)
    expected = collect_decoded_rows(valid_df)
    assert collect_decoded_rows(decode_documents(log)) == expected
    assert (
        collect_decoded_rows(decode_published(log).withColumn("status", F.lit("ok")))
        == expected
    )


def test_preserves_long_label_with_many_escapes(spark):
    trace = '\\"a":1.5;' * 20_000
    (row,) = collect_decoded_rows(
        decode_documents(
            create_log_df_from_values(spark, [document("d", meta={"t": trace})])
        )
    )
    assert row[-1] == {"t": trace}


def test_decodes_simple_document_with_many_fields(spark):
    extra_fields = {f"k{n}": "v" for n in range(30_000)}
    payload = document(
        "d", **extra_fields, tags=list(extra_fields), meta=extra_fields, count=7
    )
    (row,) = collect_decoded_rows(
        decode_documents(create_log_df_from_values(spark, [payload]))
    )
    assert row == ("ok", "d", None, 7, 0, None, extra_fields)


def test_wire_format_of_document_with_record_metadata(spark):
    payload = document('é\x1f"\n', count=7, timestamp=1, extra=True, meta={"old": "x"})
    with_metadata_df = add_record_metadata(
        decode_documents(create_log_df_from_values(spark, [payload])),
        extra_labels={"job": "test"},
    )
    assert encode_documents(with_metadata_df).first().record_value.decode() == (
        r'{"id":"é\u001F\"\n","action":null,"count":7,"timestamp":1728000000000,'
        '"history":{"deviceCountInWindow":0,"deviceBlockCountInWindow":0,"lastSeenTimestamp":0,'
        '"windowStartTime":1728000000000},'
        '"meta":{"topic":"test-log","partition":"0","offset":"0","job":"test"}}'
    )


def test_filter_pushdown_does_not_duplicate_parsing(spark, small_data, capsys):
    events = read_events(spark, f"{small_data}/device_log.parquet")
    events.filter("device_id = 'a' AND log_partition = 3").select("record_key").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert plan.count("tryValidateUTF8String") == 1
    assert "EqualTo(log_partition,3)" in plan


@pytest.mark.parametrize("query", [device_normalize, stream_device_normalize])
def test_normalized_log_decodes_like_the_original(spark, awkward_data, query):
    normalized_df = query(spark, awkward_data)
    decoded_df = normalized_df.drop("value_json", "event_ms")
    expected = [
        tuple(row[name] for name in decoded_df.columns)
        for row in run_sql_as_dicts("device_ingest", awkward_data)
        if row["status"] != "malformed"
    ]
    assert_same_rows(decoded_df, expected)
    json_keys_df = normalized_df.select(
        F.array_join(F.json_object_keys("value_json"), " ")
    ).distinct()
    assert_same_rows(
        json_keys_df, [(None,), ("id action count timestamp history meta",)]
    )


@pytest.mark.parametrize("job", [jobs.validate_log, jobs.normalize_log, jobs.rekey_log])
def test_quarantine_preserves_key_and_raw_bytes(spark, tmp_path, job):
    records = [
        Record(0, 0, 0, "block", document("d")),
        Record(0, 1, 0, "block", b"{\xff"),
    ]
    source = append_records(tmp_path / "log", records)
    output = str(tmp_path / "output")
    job(spark, source, output)
    quarantine = read_quarantine(spark, output).drop("topic", "record_ts")
    assert_same_rows(quarantine, [(1, 0, "block", b"{\xff", "malformed")])
    assert_same_rows(scan_log(spark, f"{output}/log").select("log_offset"), [(0,)])


def test_exponent_is_applied_before_truncating_to_integer(spark):
    expected_by_literal = {
        "1.9999999999999999999e0": 1,
        "0.99999999999999999999e0": 0,
        "-19.999999999999999999999E-1": -1,
        "0.00012e+5": 12,
        "7e-1": 0,
        "0e999999999999": 0,
        "9.2233720368547758079e18": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
        "9.223372036854775808e18": None,
    }
    decoded_df = decode_documents(
        create_log_df_from_values(
            spark, (f'{{"count":{text}}}' for text in expected_by_literal)
        )
    )
    actual = dict(decoded_df.select("log_offset", "payload_count").collect())
    assert actual == dict(enumerate(expected_by_literal.values()))
