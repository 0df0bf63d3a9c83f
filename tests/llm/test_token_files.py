"""Tests for token files against the reference tokenizer and for their variable-byte encoding."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tidelog.llm import queries, varbyte
from tidelog.llm.text_encoder import TextEncoder
from tidelog.llm.token_files import read_token_files, write_token_files
from tidelog.llm.vocabularies import Memo, get_vocabulary_path


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(
        get_vocabulary_path(queries.WORD_VOCABULARY_FILE), 2, by_word=True
    )


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_vocabulary_path(queries.WORD_VOCABULARY_FILE))
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)


def encode_text(encoder, text):
    batch = pa.array([b"another text", text.encode()])
    return np.frombuffer(
        encoder.encode(batch.slice(1))[0].as_py(), encoder.id_type
    ).tolist()


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_varbyte_round_trip(values):
    assert (
        varbyte.decode(*varbyte.encode(np.array(values)), len(values)).tolist()
        == values
    )


def test_varbyte_stores_lengths_in_separate_control_bytes():
    control, data = varbyte.encode(np.array([255, 256, 65_536, 16_777_216]))
    assert (control, data.hex()) == (
        bytes([0b11_10_01_00]),
        "ff" "0001" "000001" "00000001",
    )
    with pytest.raises(ValueError, match="don't agree"):
        varbyte.decode(control, data[:-1], 4)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*" \n\t.,!)\"'sAΣİé\u0301\u00a07", "<|endoftext|>"])
        | st.text()
    )
)
def test_encoding_by_word_matches_tokenizer(encoder, ids_of, parts):
    text = "".join(parts)
    assert tuple(encode_text(encoder, text)) == ids_of(text)


def test_encoding_by_word_matches_tokenizer_across_unicode_scripts(encoder, ids_of):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 37),
        *range(0xE000, 0x20000, 37),
    ]
    text = " ".join(f"{char}x{char}{char}." for char in map(chr, code_points))
    assert tuple(encode_text(encoder, text)) == ids_of(text)


def test_whitespace_preserving_tokenizer_requires_whole_text_encoding():
    path = get_vocabulary_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word by word"):
        TextEncoder(path, 2, by_word=True)
    wide_id_encoder = TextEncoder(path, 70_000)
    expected = [*Tokenizer.from_file(path).encode("a b").ids, 70_000]
    assert encode_text(wide_id_encoder, "a b") == expected


def test_memo_cache_respects_capacity():
    memo = Memo(str.upper, capacity=2, longest_key=3)
    assert [memo[key] for key in ("a", "b", "c", "long")] == ["A", "B", "C", "LONG"]
    assert list(memo) == ["a", "c"]


def test_edge_case_rows_round_trip_in_order_across_files(
    spark, tmp_path, encoder, ids_of
):
    output_dir = tmp_path / "100% tokens"
    write_token_files(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        str(output_dir),
        encoder,
        50_000,
    )
    assert len(list(output_dir.glob("*.tokens"))) > 1
    (output_dir / "000000-left-by-a-lost-task.tokens").write_bytes(b"partial")

    rows = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    actual = Counter((row.doc_id, tuple(np.frombuffer(row.ids, "<u4"))) for row in rows)
    assert actual == Counter(
        (doc_id, ids_of(text)) for doc_id, text in make_edge_case_rows()
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    non_null_ids = sorted(
        doc_id for doc_id, _ in make_edge_case_rows() if doc_id is not None
    )
    assert [row.doc_id for row in rows] == [None, None, *non_null_ids]


def test_frequent_ids_use_one_byte_and_corruption_is_detected(spark, tmp_path, encoder):
    write_token_files(documents(spark, [(1, "zebra " * 4_000)]), str(tmp_path), encoder)
    (file,) = tmp_path.glob("*.tokens")
    assert file.stat().st_size < 4_000 * 1.3
    # Simulate corruption by overwriting the end of the file.
    file.write_bytes(file.read_bytes()[:-9] + bytes([1] * 9))
    with pytest.raises(Exception, match="damaged block"):
        read_token_files(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path, encoder):
    write_token_files(documents(spark, []), str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_query_on_sample_data(spark, small_data, ids_of):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_sample_rows(small_data, "documents", "doc_id", "text")
    ):
        ids = np.array(ids_of(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_file_index(spark, small_data), expected)
