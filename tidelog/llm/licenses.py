"""Licence notice detection with a trained paragraph classifier. Runs entirely in the JVM.

A logistic regression on word unigrams and bigrams assigns each paragraph to a licence family or the
`unknown` class. Each prediction is then checked against that family's templates. The model is
embedded as a fixed-size literal, so a scan is a single projection with no shuffle.
"""

import json
from dataclasses import dataclass
from itertools import product
from typing import Any

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.barriers import pushdown_barrier, chain_transforms
from tidelog.llm.arrays import zip_with_next
from tidelog.llm.license_templates import HARD_NEGATIVES, build_templates
from tidelog.storage.scratch import scratch_scope, stage

UNKNOWN_LICENSE = "unknown"

# A paragraph ends at a blank line or a line that ends a sentence. Other line breaks are wrapping.
_PARAGRAPH_BREAK_PATTERN = r"""[.!?]["')\]]?[ \t\r]*+\n|\n[ \t\r]*+\n"""
_WORD_PATTERN = r"[\p{L}\p{N}]+"

# Paragraphs matching these keywords may be notices, so they aren't used as negative examples.
_NOTICE_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights|rechte|droits|derechos|public domain|permi[st]|proprietary"
    r"|prohibited|creative commons|\bcc[ -]?(by|0)|gpl|\bmpl"
)

_EXAMPLES_PER_CLASS = 300
_WORD_DROPOUT_PERCENT = 4
_MAX_EXAMPLE_CHARS = 4_000
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated linear classifier over n-grams.

    `weights` lists the most frequent n-grams first. `UNKNOWN_LICENSE` is the first of `classes`.
    """

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    template_bigrams: dict[str, list[list[str]]]

    def probabilities(self, ngrams: Column) -> Column:
        """Return the class probabilities for a paragraph's n-grams."""
        weight_map = _nested_literal(self.weights, "map<string, array<double>>")
        known_ngrams = F.array_distinct(
            F.filter(ngrams, lambda ngram: ngram.isin(list(self.weights)))
        )
        logits = F.aggregate(
            known_ngrams,
            _nested_literal(self.intercepts, "array<double>"),
            lambda acc, ngram: F.zip_with(
                acc, weight_map[ngram], lambda total, weight: total + weight
            ),
        )
        return chain_transforms(logits, _softmax)

    def similarity(self, ngrams: Column, family: Column) -> Column:
        """Return the highest fraction of any `family` template's bigrams found in `ngrams`."""
        templates = _nested_literal(
            self.template_bigrams, "map<string, array<array<string>>>"
        )
        return F.array_max(
            F.transform(
                templates[family],
                lambda t: F.size(F.array_intersect(ngrams, t)) / F.size(t),
            )
        )


@scratch_scope()
def train_license_model(docs: DataFrame, max_background: int = 2_000) -> LicenseModel:
    """Train the classifier on licence templates, with background paragraphs as the unknown class.

    Up to `max_background` paragraphs are sampled by hash from `docs`, which may be empty. Half of
    the notices are appended to a background paragraph, and word dropout is applied to all notices.
    A fifth of the examples is held out to calibrate the temperature and the unknown class's bias.
    """
    spark = docs.sparkSession
    templates = {UNKNOWN_LICENSE: list(HARD_NEGATIVES), **build_templates()}
    classes = list(templates)
    template_df = _build_template_df(spark, templates)
    vocabulary = (
        template_df.select(F.explode(_unigrams_and_bigrams(F.col("words"))))
        .distinct()
        .collect()
    )
    examples = _generate_training_examples(
        template_df, _sample_background_paragraphs(docs, max_background)
    )
    known_ngrams = F.filter(
        _unigrams_and_bigrams(F.col("words")),
        lambda ngram: ngram.isin([row[0] for row in vocabulary]),
    )
    examples = examples.select(
        "label", "fold", F.array_distinct(known_ngrams).alias("grams")
    )
    # A single sorted partition of bounded size keeps training fast and deterministic.
    examples = stage(
        examples.repartition(1).sortWithinPartitions("fold", "label", "grams")
    )

    ngram_counts = examples.select(F.explode("grams").alias("gram"), "label").groupBy(
        "gram"
    )
    ngram_counts = ngram_counts.agg(
        F.count_if(F.col("label") == 0).alias("n")
    ).collect()
    ngrams = [
        row.gram for row in sorted(ngram_counts, key=lambda row: (-row.n, row.gram))
    ]
    vectors = CountVectorizerModel.from_vocabulary(
        ngrams, "grams", "features"
    ).transform(examples)
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60
    )
    model = estimator.fit(vectors.filter(F.col("fold") > 0))

    holdout_df = model.transform(vectors.filter(F.col("fold") == 0))
    labels, logits = zip(*holdout_df.select("label", "rawPrediction").collect())
    scale, shift = calibrate(
        np.array([row.toArray() for row in logits]), np.array(labels)
    )
    weights = np.round(model.coefficientMatrix.toArray().T * scale, 3)
    bigrams = template_df.filter("label > 0").select(
        "label", F.array_distinct(_bigrams(F.col("words")))
    )
    template_bigrams: dict[str, list[list[str]]] = {}
    for label, template in bigrams.collect():
        template_bigrams.setdefault(classes[label], []).append(template)
    intercepts = model.interceptVector.toArray() * scale + shift
    return LicenseModel(
        classes,
        intercepts.tolist(),
        dict(zip(ngrams, weights.tolist())),
        template_bigrams,
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return `doc_id`, `n_paragraphs`, `findings` and the sorted, confirmed `licenses` per row.

    Every paragraph containing a word is classified, and is reported as a finding if its probability
    of not being unknown is at least `min_probability`. A finding holds the `paragraph` index, the
    most likely `family` (ties broken by name), its `probability`, the `similarity` to its closest
    template, and a `confirmed` flag set when that reaches `min_similarity`. Unconfirmed findings
    are candidates for manual review.

    Null and empty texts have no paragraphs, and long texts are not truncated. Duplicate rows are
    preserved, empty input returns no rows, and other columns are ignored.
    """

    def detect_license(ngrams: Column, index: Column) -> Column:
        def build_finding(class_probs: Column) -> Column:
            family_probs = F.slice(class_probs, 2, len(model.classes))
            best_index = F.array_position(family_probs, F.array_max(family_probs)).cast(
                "int"
            )
            family = F.get(F.lit(model.classes), best_index)
            finding = chain_transforms(
                model.similarity(ngrams, family),
                lambda similarity: F.struct(
                    index.alias("paragraph"),
                    family.alias("family"),
                    F.array_max(family_probs).alias("probability"),
                    similarity.alias("similarity"),
                    (similarity >= min_similarity).alias("confirmed"),
                ),
            )
            return F.when(1 - class_probs[0] >= min_probability, finding)

        return chain_transforms(model.probabilities(ngrams), build_finding)

    def classify_paragraph(paragraph: Column, index: Column) -> Column:
        return chain_transforms(
            _words(paragraph),
            _unigrams_and_bigrams,
            lambda ngrams: detect_license(ngrams, index),
        )

    findings = F.array_compact(F.transform("paragraphs", classify_paragraph))
    confirmed_families = F.filter("findings", lambda finding: finding["confirmed"])[
        "family"
    ]
    return (
        docs.select(
            "doc_id",
            pushdown_barrier(_split_paragraphs(F.col("text"))).alias("paragraphs"),
        )
        .select(
            "doc_id",
            F.size("paragraphs").cast("long").alias("n_paragraphs"),
            pushdown_barrier(findings).alias("findings"),
        )
        .withColumn("licenses", F.sort_array(F.array_distinct(confirmed_families)))
    )


def calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search for the logit scale and the first class's bias that minimise log loss."""

    def log_loss(params: tuple[float, np.ndarray]) -> float:
        adjusted = logits * params[0] + params[1]
        label_logits = adjusted[np.arange(len(labels)), labels]
        return (np.logaddexp.reduce(adjusted, axis=1) - label_logits).mean()

    shifts = np.linspace(-3, 3, 13)[:, None] * (np.arange(logits.shape[1]) == 0)
    return min(product(np.geomspace(0.25, 4, 17), shifts), key=log_loss)


def _build_template_df(
    spark: SparkSession, templates: dict[str, list[str]]
) -> DataFrame:
    """Return each template's `label`, `words` and the `copies` needed to balance the classes."""
    rows = [
        {"label": label, "text": text, "copies": -(-_EXAMPLES_PER_CLASS // len(texts))}
        for label, texts in enumerate(templates.values())
        for text in texts
    ]
    rows_literal = _nested_literal(
        rows, "array<struct<label int, text string, copies int>>"
    )
    template_df = spark.range(0, 1, 1, 1).select(F.inline(rows_literal))
    return template_df.select(
        "label", "copies", pushdown_barrier(_words(F.col("text"))).alias("words")
    )


def _sample_background_paragraphs(docs: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` non-notice paragraphs as `context` words with a zero-based `slot`."""
    sampled_docs = docs.filter(
        F.pmod(F.xxhash64("text"), F.lit(max(docs.count(), 1))) < limit
    )
    paragraph = F.col("paragraph")
    sample = (
        sampled_docs.select(
            F.explode(_split_paragraphs(F.col("text"))).alias("paragraph")
        )
        .filter(
            (F.length(paragraph) <= _MAX_EXAMPLE_CHARS)
            & ~paragraph.rlike(_NOTICE_KEYWORD_PATTERN)
        )
        .distinct()
        .orderBy(F.xxhash64(paragraph))
        .limit(limit)
        .agg(F.sort_array(F.collect_list(_words(paragraph))).alias("contexts"))
    )
    return stage(sample.select(F.posexplode("contexts").alias("slot", "context")))


def _generate_training_examples(
    template_df: DataFrame, background_df: DataFrame
) -> DataFrame:
    """Return `words`, `label` and `fold` for augmented templates and background paragraphs."""
    seed = F.col("seed")
    copies = template_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    copies = copies.withColumn("seed", F.xxhash64("words", "copy"))
    # Half of the slots match no background paragraph, so those notices get no context.
    copies = copies.withColumn(
        "slot", F.pmod(seed, F.lit(2 * background_df.count() + 1))
    )
    retained_words = F.filter(
        "words",
        lambda _, i: F.pmod(F.xxhash64(seed, i), F.lit(100)) >= _WORD_DROPOUT_PERCENT,
    )
    notices = copies.join(background_df, "slot", "left").select(
        F.coalesce(F.concat("context", retained_words), retained_words).alias("words"),
        "label",
        "seed",
    )
    negatives = background_df.select("context", F.lit(0), F.xxhash64("context"))
    fold = F.pmod(F.xxhash64(seed), F.lit(_CALIBRATION_FOLDS))
    return notices.union(negatives).select(
        "label", fold.alias("fold"), pushdown_barrier(F.col("words")).alias("words")
    )


def _split_paragraphs(text: Column) -> Column:
    parts = F.split(F.coalesce(text, F.lit("")), _PARAGRAPH_BREAK_PATTERN)
    return F.filter(parts, lambda part: part.rlike(_WORD_PATTERN))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def _bigrams(words: Column) -> Column:
    pairs = zip_with_next(
        words, lambda word, next_word: F.concat(word, F.lit(" "), next_word)
    )
    return F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0)))


def _unigrams_and_bigrams(words: Column) -> Column:
    return F.concat(words, _bigrams(words))


def _softmax(logits: Column) -> Column:
    def normalize(exp_logits: Column) -> Column:
        total = F.aggregate(exp_logits, F.lit(0.0), lambda acc, x: acc + x)
        return chain_transforms(
            total, lambda denom: F.transform(exp_logits, lambda x: x / denom)
        )

    def exponentiate(max_logit: Column) -> Column:
        return F.transform(logits, lambda logit: F.exp(logit - max_logit))

    return chain_transforms(F.array_max(logits), exponentiate, normalize)


def _nested_literal(value: Any, schema: str) -> Column:
    """Build a nested literal from a single JSON string, which the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), schema)
