"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact PII and tokenise.

Each stage consumes the output of the previous one. Handling of nulls, empty and long texts, ties,
duplicate rows and empty tables is documented on the operator that the stage calls. Extra columns,
whatever their names, pass through every stage except the last.
"""

from pyspark.sql import DataFrame, SparkSession

from tidelog.llm.contamination import drop_contaminated
from tidelog.llm.quality_rules import filter_by_quality
from tidelog.llm.queries import encode_documents, read_table
from tidelog.llm.sanitising import sanitise
from tidelog.llm.simhash import drop_near_duplicates
from tidelog.storage.scratch import create_scratch_folder, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or are outliers for their language and source."""
    return filter_by_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest doc_id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal identifiers, and the terms that reveal them, from every document."""
    return sanitise(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document, adding digests of the token ids and of the decoded text."""
    return encode_documents(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii", hide_personal_data),
    ("byte_level_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table of a data directory.

    Each stage's output is written as Parquet to shared storage and read back, so losing an executor
    never recomputes a completed stage. A stage's scratch tables are released once it is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = create_scratch_folder(spark)
    for stage_name, stage_fn in STAGES:
        with scratch_scope():
            stage_fn(spark, docs, sf_dir).write.parquet(f"{output_dir}/{stage_name}")
        docs = spark.read.parquet(f"{output_dir}/{stage_name}")
    return docs
