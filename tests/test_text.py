"""Tests for line decoding, tokenization and word count export formats."""

import pyarrow.parquet as pq
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import create_log_df_from_values
from tests.comparing import assert_same_rows
from tidelog.functions.text import has_words, words
from tidelog.functions.times import window_start
from tidelog.operators import counts, exports
from tidelog.operators.validation import validate_lines
from tidelog.plans.words.queries import text_log_scan

# Synthetic lines. The last two contain intentionally invalid UTF-8.
EXPECTED_WORDS_BY_LINE = {
    "Tide, TIME!": ["tide", "time"],
    " a b": ["", "a", "b"],
    "": [""],
    "!!!": [],
    "\n": [],
    "Größe ÉTÉ niño": ["größe", "été", "niño"],
    " Don't re_key 3.14": ["", "don", "t", "re_key", "3", "14"],
    "a\nb\u00a0c": ["a", "b", "c"],
    "中文，测试": ["中文", "测试"],
    "🙂ok🙂fine": ["", "ok", "fine"],
    "ΟΔΟΣ İ": ["οδος", "i\u0307"],
    "e\u0301 a\u200db": ["e\u0301", "a\u200db"],
    b"ab\xffcd": ["ab", "cd"],
    b"\xe2\x82end": ["", "end"],
}


def split_in_spark(spark, values):
    lines_df = validate_lines(create_log_df_from_values(spark, values))
    rows = lines_df.select("log_offset", words("line"), has_words("line")).collect()
    assert all(bool(tokens) == has_tokens for _, tokens, has_tokens in rows)
    return [tokens for _, tokens, _ in sorted(rows)]


def test_tokenizes_edge_case_lines(spark):
    assert split_in_spark(spark, EXPECTED_WORDS_BY_LINE) == list(
        EXPECTED_WORDS_BY_LINE.values()
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("aZ9_ -'\nßÉ\u0301я中🙂\u200c", max_size=8), min_size=30, max_size=60
    )
)
def test_tokenization_matches_regex_split(spark, lines):
    def split_in_python(line):
        tokens = regex.split(r"\W+", line.lower())
        while line and tokens and not tokens[-1]:
            tokens.pop()
        return tokens

    assert split_in_spark(spark, lines) == [split_in_python(line) for line in lines]


def test_long_lines_and_words_are_not_truncated(spark):
    long_line_tokens, long_word_tokens = split_in_spark(
        spark, ["ab " * 50_000, " " * 50_000 + "x" * 50_000]
    )
    assert long_line_tokens == ["ab"] * 50_000
    assert long_word_tokens == ["", "x" * 50_000]


@pytest.mark.parametrize("data", ["awkward_data", "small_data"])
def test_scan_matches_python_utf8_decoding(spark, request, data):
    data_dir = request.getfixturevalue(data)
    table = pq.read_table(f"{data_dir}/text_log.parquet")
    expected = [
        (
            *(
                row[name]
                for name in ("log_partition", "log_offset", "topic", "record_key")
            ),
            micros // 1000,
            (
                None
                if row["record_value"] is None
                else row["record_value"].decode(errors="replace")
            ),
        )
        for row, micros in zip(
            table.to_pylist(), table["record_ts"].cast("int64").to_pylist()
        )
    ]
    assert_same_rows(text_log_scan(spark, data_dir), expected)


def test_window_start_floors_pre_epoch_timestamps(spark):
    window_starts_df = spark.range(-60_001, 60_001, 30_000).select(
        window_start(60_000, "id")
    )
    assert_same_rows(
        window_starts_df, [(-120_000,), (-60_000,), (-60_000,), (0,), (0,)]
    )


def test_export_formats_round_trip(spark):
    rows = [("tide", 60_000, 3), ("", 0, 1), ("ночь", -60_000, 2**62 + 1)]
    counts_df = spark.createDataFrame(
        rows, "word string, window_start bigint, word_count bigint"
    )

    lines_df = exports.encode_count_lines(counts_df, "word_count", 60_000)
    assert {"[tide@60000/120000] 3", "[@0/60000] 1"} < {
        row.line for row in lines_df.collect()
    }
    assert_same_rows(
        exports.decode_count_lines(lines_df).select(counts_df.columns), rows
    )

    records_df = exports.encode_window_count_records(counts_df)
    assert_same_rows(
        records_df,
        [
            (
                word.encode() + start.to_bytes(8, "big", signed=True),
                count.to_bytes(8, "big"),
            )
            for word, start, count in rows
        ],
    )
    assert_same_rows(
        exports.decode_window_count_records(records_df).select(counts_df.columns), rows
    )


def test_large_count_change_explodes_to_one_row_per_increment(spark):
    change_df = spark.sql(
        "SELECT 'tide' AS word, 7L AS previous_count, 30007L AS count"
    )
    exploded_df = counts.explode_count_changes(change_df)
    stats_df = exploded_df.agg(
        F.min("count"), F.max("count"), F.count("*"), F.count_distinct("count")
    )
    assert tuple(stats_df.first()) == (8, 30_007, 30_000, 30_000)


def test_rollup_rejects_non_divisible_window_sizes(spark):
    with pytest.raises(ValueError, match="must divide"):
        counts.roll_up_words(
            validate_lines(create_log_df_from_values(spark, ["a"])), [7_000, 60_000]
        )
