"""Tests for byte network gradients, chunk coverage and accuracy on held-out documents."""

import zlib

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tidelog.llm import queries
from tidelog.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    TrainingConfig,
    split_into_chunks,
)
from tidelog.llm.quality_classifier import score_quality, train_quality_network

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture
def network():
    untrained = ByteNetwork()
    untrained.weights = {
        name: array.astype(float) for name, array in untrained.weights.items()
    }
    untrained.weights["output"] += np.random.default_rng(0).normal(
        size=untrained.weights["output"].shape
    )
    return untrained


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    batch = rng.integers(0, 257, (4, 2, CHUNK_BYTES))
    labels = np.array([0, 1, 1, 0])
    loss, gradients = network.gradients(batch, labels)
    for name, weights in network.weights.items():
        step = rng.normal(0, 1e-8, weights.shape)
        weights += step
        loss_delta = network.gradients(batch, labels)[0] - loss
        weights -= step
        assert loss_delta == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-3
        ), name


@pytest.mark.parametrize("length", [5, 255, 256, 257, 480, 481, 2_000])
def test_chunks_cover_every_five_byte_window(length):
    text = np.random.default_rng(length).bytes(length)
    chunks = [
        chunk[chunk < 256].astype(np.uint8).tobytes()
        for chunk in split_into_chunks(text)
    ]
    assert all(
        any(text[i : i + 5] in chunk for chunk in chunks) for i in range(length - 4)
    )


def test_end_of_long_text_affects_score(network):
    text = prose(1, 20_000).encode()
    assert network.probability(text + b"a" * 99) != network.probability(
        text + b"#" * 99
    )


def test_handles_edge_case_rows_and_labels(spark):
    low_quality_rows = [(n, prose(n, 50).replace(" ", "### ")) for n in range(100, 110)]
    labels = [(n, 0) for n, _ in low_quality_rows] + [
        (n, 1) for n in (1, 8, 10, 10, 11, None, 999)
    ]
    labels += [(4, 0), (4, 1), (5, None), (6, 7)]
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + low_quality_rows)
    )
    network = train_quality_network(
        docs, table(spark, labels, LABELS_SCHEMA), training=TrainingConfig(steps=40)
    )
    rows = score_quality(docs, network).collect()
    assert len(rows) == len(make_edge_case_rows() + low_quality_rows) and all(
        0 <= row.score <= 1 for row in rows
    )
    scores = dict(rows)
    assert scores[1] == scores[2] and scores[100] < 0.3 < scores[8]


def test_learns_only_prior_when_a_class_is_missing(spark):
    docs = documents(spark, [(1, "a"), (2, None)])
    network = train_quality_network(docs, table(spark, [], LABELS_SCHEMA))
    assert_same_rows(score_quality(docs, network), [(1, 0.5), (2, 0.5)])
    network = train_quality_network(
        docs, table(spark, [(1, 1), (2, 1)], LABELS_SCHEMA), max_docs=1
    )
    assert network.probability(b"b") == pytest.approx(2 / 3)
    assert score_quality(documents(spark, []), network).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, medium_data):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, medium_data).collect()
    }
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.3)
    labels = read_sample_rows(medium_data, "labels", "doc_id", "quality")
    for label in (0, 1):
        is_correct = [
            scores[n].predicted == label
            for n, q in labels
            if q == label and scores[n].held_out
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0
