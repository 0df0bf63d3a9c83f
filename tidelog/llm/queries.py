"""Named queries that run each operator with production settings on a table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import (
    contamination,
    identifiers,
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
from tidelog.llm.vocabularies import get_vocabulary_path
from tidelog.plans.dataset import get_table_path
from tidelog.storage.scratch import create_scratch_folder

WORD_VOCABULARY_FILE = "word_bpe_49k.json"
BYTE_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
EOS_TOKEN_ID = 2
LABEL_FOLDS = 5
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and checksum."""
    output_dir = create_scratch_folder(spark)
    encoder = TextEncoder(
        get_vocabulary_path(WORD_VOCABULARY_FILE), EOS_TOKEN_ID, by_word=True
    )
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, encoder
    )
    token_docs = token_files.read_token_files(spark, output_dir)
    return token_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum doc_id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a network trained without the `held_out` fold."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    fold = F.crc32(F.col("doc_id").cast("string")) % LABEL_FOLDS
    held_out = F.coalesce(fold == 0, F.lit(True))
    network = quality_classifier.train_quality_network(docs, labels.filter(~held_out))
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    scores = quality_classifier.score_quality(docs, network)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed license families, most probable match and finding counts."""
    docs = read_table(spark, data_dir, "documents")
    scanned = licenses.scan_licenses(docs, licenses.train_license_model(docs))
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    fields = ("probability", "similarity", "family")
    best_match = F.array_max(
        F.transform(
            confirmed,
            lambda finding: F.struct(*(finding[name].alias(name) for name in fields)),
        )
    )
    return scanned.select(
        "doc_id",
        F.coalesce(best_match["family"], F.lit(licenses.UNKNOWN_LICENSE)).alias(
            "family"
        ),
        best_match["probability"].alias("probability"),
        best_match["similarity"].alias("similarity"),
        F.concat_ws(",", "licenses").alias("licenses"),
        "n_paragraphs",
        _array_length(confirmed).alias("n_confirmed"),
        (_array_length("findings") - _array_length(confirmed)).alias("n_unconfirmed"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, quality filter verdict and outlier signals."""
    verdicts = quality_rules.evaluate_quality(read_table(spark, data_dir, "documents"))
    return verdicts.withColumn("outliers", F.concat_ws(",", "outliers"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and which items match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination.compute_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_length("item_ids").alias("n_items"),
        _array_digest(F.col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    texts = main_text.extract_pages(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, their span digest and spans to redact."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )

    return sanitising.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            _array_length(filter_spans(kind)).alias(f"n_{kind}")
            for kind in identifiers.IDENTIFIER_KINDS
        ),
        _array_digest(format_spans(filter_spans(*identifiers.IDENTIFIER_KINDS))).alias(
            "base_sha256"
        ),
        F.concat_ws(",", format_spans("spans")).alias("spans"),
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and their decoded bytes."""
    return encode_documents(read_table(spark, data_dir, "documents")).drop("token_ids")


def encode_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `token_ids`, the token count, and digests of the ids and decoded bytes."""
    vocabulary = Vocabulary.from_file(get_vocabulary_path(BYTE_VOCABULARY_FILE))
    codec = BytePairCodec(docs.sparkSession, vocabulary)
    ids = F.col("coded.ids")
    return docs.select("doc_id", codec.round_trip("text").alias("coded")).select(
        "doc_id",
        _array_length(ids).alias("n_tokens"),
        _array_digest(ids.cast("array<string>")).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        ids.alias("token_ids"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the web pages to WARC files, read them back, and return the verified records."""
    output_dir = create_scratch_folder(spark)
    warc.write_warc(read_table(spark, data_dir, "pages"), output_dir)
    records = warc.read_warc(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _array_length(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _array_digest(values: Column) -> Column:
    return F.sha2(F.concat_ws(",", values), 256)
