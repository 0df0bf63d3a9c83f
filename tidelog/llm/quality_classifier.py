"""Document quality scoring with a `ByteNetwork` trained on labelled documents."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.byte_network import (
    CHUNK_BYTES,
    SYMBOL_DTYPE,
    ByteNetwork,
    TrainingConfig,
    split_into_chunks,
)
from tidelog.llm.workers import map_values, encode_utf8


def train_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 6_000,
    max_chunks: int = 6,
    training: TrainingConfig = TrainingConfig(),
) -> ByteNetwork:
    """Train a network on a bounded sample of the documents that have a `quality` in `labels`.

    The sample is the `max_docs` documents with the lowest ID hashes, each reduced to at most
    `max_chunks` evenly spaced chunks (18 MB in total by default). Null IDs and labels other than 0
    and 1 are ignored. Conflicting labels for an ID are resolved by majority vote, and ties are
    dropped. Unless both classes are present, every text gets the same score.
    """
    majority_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("share"))
        .filter(F.col("share") != 0.5)
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sort_keys = (F.xxhash64("doc_id"), "doc_id")
    sampled_labels = F.broadcast(majority_labels.orderBy(*sort_keys).limit(max_docs))
    sampled_chunks = map_values(
        lambda text: _sample_chunks_evenly(text, max_chunks),
        "binary",
        encode_utf8("text"),
    )
    sample = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("doc_id", "share", sampled_chunks.alias("chunks"))
        .orderBy(*sort_keys, "chunks")
        .limit(max_docs)
        .collect()
    )
    texts = [
        np.frombuffer(row.chunks, SYMBOL_DTYPE).reshape(-1, CHUNK_BYTES)
        for row in sample
    ]
    network = ByteNetwork(training.seed)
    network.fit(texts, np.array([round(row.share) for row in sample]), training)
    return network


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability of label 1 given its full text.

    Null text is scored as an empty string. Duplicate rows are preserved, empty input returns no
    rows, and the score depends only on `text`. No shuffle is required.
    """
    score = map_values(network.probability, "double", encode_utf8("text"))
    return docs.select("doc_id", score.alias("score"))


def _sample_chunks_evenly(text: bytes, max_chunks: int) -> bytes:
    chunks = split_into_chunks(text)
    return chunks[
        np.linspace(0, len(chunks) - 1, min(max_chunks, len(chunks)), dtype=int)
    ].tobytes()
