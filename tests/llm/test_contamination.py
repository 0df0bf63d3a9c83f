"""Tests for the prefix-filtered join, using brute-force n-gram matching as the reference."""

import random
from collections import Counter
from hashlib import sha256

import pytest

from tests.comparing import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tidelog.llm import contamination, queries
from tidelog.llm.contamination import (
    OverlapRule,
    compute_benchmark_overlap,
    drop_contaminated,
)

ITEMS_SCHEMA = "item_id long, text string"
PASSAGE = " ".join(f"w{n}" for n in range(13))


def assert_matches_reference(spark, rows, items, **options):
    docs_df = with_conflicting_columns(documents(spark, rows))
    benchmark_df = with_conflicting_columns(table(spark, items, ITEMS_SCHEMA))
    actual = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in compute_benchmark_overlap(docs_df, benchmark_df, **options).collect()
    ]
    assert Counter(actual) == Counter(plain.compute_overlaps(rows, items))


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    long_text_suffix = " ".join(prose(8, 70_000).split()[-20:])
    items = [
        (1, None),
        (2, "?!"),
        (3, "ONE"),
        (4, "two-words"),
        (5, long_text_suffix),
        (6, "ÉCOLE"),
    ]
    items += [
        (9, prose(10, 15)),
        (10, prose(10, 14)),
        (10, prose(10, 14)),
        (None, prose(13, 20)),
    ]
    assert_matches_reference(spark, make_edge_case_rows(), items)


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_handles_heavily_overlapping_ngrams_from_two_word_vocabulary(
    spark, block_bytes
):
    rng = random.Random(3)

    def generate_text(length):
        return " ".join(rng.choices("ab", weights=(4, 1), k=length))

    items = [
        (n, generate_text(length))
        for n, length in enumerate([4, 5, 6, 9, 12, *range(13, 28)])
    ]
    assert_matches_reference(
        spark,
        [(n, generate_text(n)) for n in range(80)],
        items,
        block_bytes=block_bytes,
    )


@pytest.mark.parametrize("join", ["broadcast", "salted"])
def test_large_benchmark_gives_same_result_without_collecting_to_driver(
    spark, request, monkeypatch, join
):
    rule = OverlapRule()
    if join == "salted":
        request.getfixturevalue("salted_lookups")
        rule = OverlapRule(shingle_words=2, min_containment=0.8)
    texts = [
        f"{PASSAGE} {PASSAGE} x {PASSAGE}",
        PASSAGE.replace("w6", "x"),
        PASSAGE[3:],
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*make_edge_case_rows(), *enumerate(texts, 20), (30, PASSAGE[:-4])]
        )
    )
    items = [
        (1, None),
        (2, "ONE"),
        (3, "ÉCOLE"),
        (4, PASSAGE),
        (5, PASSAGE),
        (None, prose(13, 20)),
    ]
    benchmark_df = table(spark, items, ITEMS_SCHEMA)
    expected = compute_benchmark_overlap(docs_df, benchmark_df, rule).collect()

    monkeypatch.delattr(contamination, "_Windows")
    actual = compute_benchmark_overlap(
        docs_df, benchmark_df, rule, block_bytes=100
    ).collect()
    assert Counter(map(repr, actual)) == Counter(map(repr, expected))


def test_drops_documents_at_five_percent_overlap(spark):
    rows = [
        (1, f"{prose(1, 247)} {PASSAGE}"),
        (2, f"{prose(1, 248)} {PASSAGE}"),
        (3, PASSAGE[:-4]),
    ]
    docs_df = with_conflicting_columns(documents(spark, [*rows, (4, None), (4, None)]))
    clean_df = drop_contaminated(docs_df, table(spark, [(1, PASSAGE)], ITEMS_SCHEMA))
    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(clean_df.select("doc_id"), [(2,), (3,), (4,), (4,)])


def test_lower_containment_threshold_matches_passages_with_one_changed_word(spark):
    def replace_words(*positions):
        return " ".join("other" if n in positions else f"w{n}" for n in range(13))

    rows = [(n, replace_words(n)) for n in range(13)] + [(99, replace_words(3, 9))]
    rule = OverlapRule(shingle_words=2, min_containment=0.8)
    overlap_df = compute_benchmark_overlap(
        documents(spark, rows), table(spark, [(1, PASSAGE)], ITEMS_SCHEMA), rule
    )
    assert_same_rows(
        overlap_df.select("doc_id", "n_hit"), [(n, 13) for n in range(13)] + [(99, 0)]
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert_matches_reference(spark, [], [(1, PASSAGE)])
    assert_matches_reference(spark, [(1, PASSAGE)], [])


def test_query_on_sample_data(spark, medium_data):
    rows = read_sample_rows(medium_data, "documents", "doc_id", "text")
    overlaps = plain.compute_overlaps(
        rows, read_sample_rows(medium_data, "benchmark", "item_id", "text")
    )
    expected = [
        (
            *leading_fields,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for *leading_fields, item_ids, contaminated in overlaps
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, medium_data), expected)
