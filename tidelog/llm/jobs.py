"""Jobs for `python -m tidelog.llm` that run the operators on Parquet inputs and outputs."""

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tidelog.llm import (
    contamination,
    licenses,
    main_text,
    quality_classifier,
    quality_rules,
    sanitising,
    simhash,
    token_files,
    warc,
)
from tidelog.llm.byte_pairs import BytePairCodec, Vocabulary
from tidelog.llm.text_encoder import TextEncoder
from tidelog.storage.outputs import write_table
from tidelog.storage.scratch import scratch_scope


@scratch_scope()
def filter_quality(
    spark: SparkSession, source: str, output: str, fence_spreads: float = 3.0
) -> None:
    """Keep the documents that pass the quality rules for their language and source."""
    rules = quality_rules.QualityRules(fence_spreads=fence_spreads)
    write_table(
        quality_rules.filter_by_quality(spark.read.parquet(source), rules), output
    )


def score_quality(spark: SparkSession, source: str, labels: str, output: str) -> None:
    """Train the byte-level quality classifier on a labelled sample, then score all documents."""
    docs = spark.read.parquet(source)
    model = quality_classifier.train_quality_network(docs, spark.read.parquet(labels))
    write_table(quality_classifier.score_quality(docs, model), output)


@scratch_scope()
def deduplicate(
    spark: SparkSession,
    source: str,
    output: str,
    shingle_words: int = 3,
    max_distance: int = 2,
) -> None:
    """Deduplicate with SimHash, keeping one document per group of near-duplicates."""
    docs = spark.read.parquet(source)
    write_table(simhash.drop_near_duplicates(docs, shingle_words, max_distance), output)


@scratch_scope()
def decontaminate(
    spark: SparkSession, source: str, benchmark: str, output: str
) -> None:
    """Drop documents contaminated by benchmark passages."""
    docs = spark.read.parquet(source)
    items = spark.read.parquet(benchmark)
    write_table(contamination.drop_contaminated(docs, items), output)


@scratch_scope()
def sanitise(
    spark: SparkSession, source: str, output: str, protected_terms: Sequence[str] = ()
) -> None:
    """Redact PII, protected terms, and terms that could disclose either."""
    rule = sanitising.DisclosureRule(protected_terms=tuple(protected_terms))
    write_table(sanitising.sanitise(spark.read.parquet(source), rule), output)


def scan_licenses(spark: SparkSession, source: str, output: str) -> None:
    """Detect the license notices in each document."""
    docs = spark.read.parquet(source)
    write_table(
        licenses.scan_licenses(docs, licenses.train_license_model(docs)), output
    )


def extract_text(
    spark: SparkSession, source: str, output: str, sigma: float = 1.0
) -> None:
    """Extract the main text from each web page."""
    write_table(main_text.extract_pages(spark.read.parquet(source), sigma), output)


def encode(spark: SparkSession, source: str, vocabulary: str, output: str) -> None:
    """Encode each document as byte-level BPE token IDs, using a vocabulary file of ranks."""
    codec = BytePairCodec(spark, Vocabulary.from_file(vocabulary))
    token_ids = codec.encode("text").alias("token_ids")
    write_table(spark.read.parquet(source).select("doc_id", token_ids), output)


def write_tokens(
    spark: SparkSession,
    source: str,
    tokenizer: str,
    end_id: int,
    output: str,
    by_word: bool = False,
) -> None:
    """Write the documents as compact token files, ordered by document ID."""
    encoder = TextEncoder(tokenizer, end_id, by_word=by_word)
    token_files.write_token_files(spark.read.parquet(source), output, encoder)


def write_warc(spark: SparkSession, source: str, output: str) -> None:
    """Write web pages as WARC archives."""
    warc.write_warc(spark.read.parquet(source), output)


def read_warc(spark: SparkSession, source: str, output: str) -> None:
    """Verify WARC archives and write their records as a table."""
    write_table(warc.read_warc(spark, source), output)


@scratch_scope()
def read_pages(spark: SparkSession, source: str, output: str) -> None:
    """Verify WARC archives, resolve revisit records, and write the web pages as a table."""
    write_table(warc.read_pages(spark, source), output)


JOBS: dict[str, Callable] = {
    "filter-quality": filter_quality,
    "score-quality": score_quality,
    "deduplicate": deduplicate,
    "decontaminate": decontaminate,
    "sanitise": sanitise,
    "scan-licenses": scan_licenses,
    "extract-text": extract_text,
    "encode": encode,
    "write-tokens": write_tokens,
    "write-warc": write_warc,
    "read-warc": read_warc,
    "read-pages": read_pages,
}
