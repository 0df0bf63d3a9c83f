"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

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
from tidelog.llm import queries, simhash
from tidelog.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def signed(bits):
    return bits - (bits >> 63 << 64)


@pytest.mark.parametrize(
    ("distance", "segment_bits", "capacity"),
    [
        *((*grid, 1_000) for grid in [(0, 4), (1, 4), (2, 4), (2, 2), (3, 8), (4, 16)]),
        *[(2, 4, 1), (2, 4, 3), (3, 8, 4)],
    ],
)
def test_grid_join_finds_exactly_the_pairs_within_hamming_distance(
    spark, distance, segment_bits, capacity
):
    rng = random.Random(distance)
    fingerprints = {0, 1 << 63, 2**64 - 1}
    for centre in (0, 2**64 - 1, rng.getrandbits(64), rng.getrandbits(64)):
        for _ in range(60):
            flipped_bits = rng.sample(
                [0, 1, 2, 3, 4, 17, 31, 32, 60, 61, 62, 63], rng.randint(0, 4)
            )
            fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    fingerprints_df = table(
        spark, [(signed(bits),) for bits in fingerprints], "fingerprint long"
    )
    pairs = find_near_duplicate_pairs(fingerprints_df, distance, segment_bits, capacity)
    actual_pairs = set(map(frozenset, pairs.distinct().collect()))
    expected_pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    )
    assert actual_pairs == {frozenset(map(signed, pair)) for pair in expected_pairs}


def test_skewed_cell_avoids_quadratic_self_join(spark, monkeypatch):
    # Each bit pair has exactly one bit set, so these share a cell in every grid but the finest.
    rng = random.Random(5)
    skewed_fingerprints = [
        sum(rng.choice([1, 2]) << shift for shift in range(0, 62, 2))
        for _ in range(2_000)
    ]
    expected_pairs = {(bits | 1 << 62, bits) for bits in skewed_fingerprints[:5]}
    fingerprints_df = table(
        spark,
        [(bits,) for bits in [*skewed_fingerprints, *dict(expected_pairs)]],
        "fingerprint long",
    )
    original_in_range = simhash._in_range
    candidates = []

    def spy_in_range(*args):
        candidates.append(original_in_range(*args))
        return candidates[-1]

    monkeypatch.setattr(simhash, "_in_range", spy_in_range)
    assert (
        set(map(tuple, find_near_duplicate_pairs(fingerprints_df, 2).collect()))
        == expected_pairs
    )
    assert sum(pairs.count() for pairs in candidates) < 40 * len(skewed_fingerprints)


def test_groups_edge_case_rows_and_transitive_near_duplicates(spark, salted_lookups):
    words = prose(1, 900).split()
    sliding_window_rows = [
        (100 + n, " ".join(words[n : 800 + n])) for n in range(0, 60, 3)
    ]
    duplicate_rows = [
        (200 + n, prose(2, 30).upper() if n % 2 else prose(2, 30)) for n in range(20)
    ]
    rows = make_edge_case_rows() + sliding_window_rows + duplicate_rows
    expected = [
        (doc_id, signed(bits), group_id)
        for doc_id, bits, group_id in plain.find_connected_components(rows)
    ]
    assert len({bits for _, bits, group_id in expected if group_id == 100}) > 2
    assert_same_rows(
        find_near_duplicate_groups(with_conflicting_columns(documents(spark, rows))),
        expected,
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    a, b, c, d, e = (prose(seed, 30) for seed in range(5))
    rows = [
        (3, a),
        (1, a),
        (None, a),
        (2, b),
        (2, b),
        (3, c),
        (None, d),
        (None, d),
        (4, e),
        (5, None),
        (6, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(1, a), (2, b), (3, c), (None, d), (4, e), (5, None)]
    assert_same_rows(
        deduplicated_df.filter(F.col("identity") == "identity").select(
            "doc_id", "text"
        ),
        expected,
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_on_sample_data(spark, small_data):
    components = plain.find_connected_components(
        read_sample_rows(small_data, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{bits:016x}", group_id) for doc_id, bits, group_id in components
    ]
    assert_same_rows(queries.simhash_groups(spark, small_data), expected)
