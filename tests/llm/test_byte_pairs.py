"""Tests for the backtracking BPE encoder, using tiktoken as the reference."""

import base64
import random
import tracemalloc
from hashlib import sha256
from pathlib import Path

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tidelog.llm import queries
from tidelog.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec, Vocabulary
from tidelog.llm.vocabularies import get_vocabulary_path
from tidelog.storage.scratch import stage

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(get_vocabulary_path(queries.BYTE_VOCABULARY_FILE))


@pytest.fixture(scope="module")
def ids_of():
    lines = (
        Path(get_vocabulary_path(queries.BYTE_VOCABULARY_FILE))
        .read_bytes()
        .splitlines()
    )
    return build_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def compute_digests(encode, rows):
    for doc_id, text in rows:
        token_ids = encode(text or "")
        hash_inputs = (",".join(map(str, token_ids)), text or "")
        yield doc_id, len(token_ids), *(
            sha256(value.encode()).hexdigest() for value in hash_inputs
        )


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"   \n\r\x1c\x85\u00a0.'sa7é", "'ll", "the"]) | st.text()
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(vocabulary, ids_of, parts):
    text = "".join(parts)
    assert vocabulary.encode(text.encode()).tolist() == ids_of(text)


def test_pretokenisation_matches_tiktoken_for_all_letters_and_numbers(
    vocabulary, ids_of
):
    characters = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    texts = (f"{character}'ll {character}'ll" for character in characters)
    assert not [
        text
        for text in texts
        if vocabulary.encode(text.encode()).tolist() != ids_of(text)
    ]


def test_backtracks_when_longest_match_conflicts_with_merge_order():
    ranks = SINGLE_BYTE_RANKS | {b"bc": 256, b"ab": 257}
    assert Vocabulary(ranks).encode(b"abc").tolist() == [ord("a"), 256]


@pytest.mark.parametrize("seed", range(200))
def test_encoding_matches_tiktoken_for_random_rank_order(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    ranks = SINGLE_BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    vocabulary = Vocabulary(ranks)
    reference_encode = build_reference_encoder(ranks)
    for length in range(40):
        text = "".join(rng.choices("ab", k=length))
        assert vocabulary.encode(text.encode()).tolist() == reference_encode(text)


def test_peak_memory_is_bounded_for_long_input_with_many_matches():
    ranks = SINGLE_BYTE_RANKS | {b"a" * length: 254 + length for length in range(2, 17)}
    vocabulary = Vocabulary(ranks)
    text = b"a" * 20_003
    tracemalloc.start()
    try:
        token_ids = vocabulary.encode(text)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert token_ids.tolist() == build_reference_encoder(ranks)(text.decode())
    assert peak_bytes < 25 * len(text)


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})


def test_handles_edge_case_rows(spark, ids_of):
    encoded_df = queries.encode_documents(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    assert_same_rows(
        encoded_df.drop("token_ids"),
        list(compute_digests(ids_of, make_edge_case_rows())),
    )
    assert queries.encode_documents(documents(spark, [])).collect() == []


def test_persisted_token_ids_decode_to_original_text(spark, vocabulary):
    codec = BytePairCodec(spark, vocabulary)
    rows = make_edge_case_rows()[:7]
    staged_df = stage(
        documents(spark, rows).select("doc_id", codec.encode("text").alias("ids"))
    )
    decoded_df = staged_df.select("doc_id", codec.decode(F.col("ids")).cast("string"))
    assert_same_rows(decoded_df, [(doc_id, text or "") for doc_id, text in rows])


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], None, [104, None], [-1], [256]]
    df = table(spark, enumerate(id_lists), "n int, ids array<int>")
    decoded_df = df.select(
        "n", BytePairCodec(spark, Vocabulary(SINGLE_BYTE_RANKS)).decode(F.col("ids"))
    )
    assert_same_rows(decoded_df, list(enumerate([b"hi", b"", None, None, None, None])))


def test_query_on_sample_data(spark, small_data, ids_of):
    expected = compute_digests(
        ids_of, read_sample_rows(small_data, "documents", "doc_id", "text")
    )
    assert_same_rows(queries.byte_pair_round_trip(spark, small_data), list(expected))
