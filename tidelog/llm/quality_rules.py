"""Quality rules with adaptive thresholds per language and source. Runs entirely in the JVM.

Two base rules reject texts that are too short or too repetitive to measure. For the remaining
texts, each signal's quartiles are estimated with a sketch per language and source, and a text is
rejected if any signal falls outside its group's Tukey fences. Unlike a percentile cutoff, this
drops nothing from a clean group.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions.barriers import pushdown_barrier, chain_transforms
from tidelog.llm.arrays import positions, zip_with_next
from tidelog.llm.lookups import DEMAND_COLUMN, LookupTable, is_hot_key_candidate
from tidelog.storage.scratch import stage

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]+"
_WINDOW_WORDS = 8

# Grouping keys for each level, from the finest granularity to the whole corpus.
_GROUPING_LEVELS = (("lang", "source"), ("lang",), ())
_MERGE_SALT_BUCKETS = 16


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts, with flags for whether low or high outliers are rejected.

    `min_spread` is a lower bound on the interquartile range. It applies to low-variance groups,
    such as one where almost no text contains symbols.
    """

    name: str
    count: str
    per: str
    min_spread: float
    low_is_bad: bool = False
    high_is_bad: bool = True

    @property
    def value(self) -> Column:
        return F.try_divide(f"counts.{self.count}", f"counts.{self.per}")


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.6, low_is_bad=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.04),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    QualitySignal("stutter", "n_stutters", "n_words", 0.07),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.1),
    QualitySignal(
        "letters", "n_letters", "word_chars", 0.13, low_is_bad=True, high_is_bad=False
    ),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the base rules and outlier fences.

    Fences lie `fence_spreads` interquartile ranges beyond each quartile. A group with fewer than
    `min_group_docs` texts falls back to its language's fences, and a language with too few falls
    back to the corpus-wide fences. Quartiles are exact for up to `sketch_size` texts; beyond that
    the sketches are randomised, with a rank error of about 1.5% at the default size.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    signals: tuple[QualitySignal, ...] = QUALITY_SIGNALS
    fence_spreads: float = 3.0
    min_group_docs: int = 50
    sketch_size: int = 200


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, `COUNT_COLUMNS`, `base_failed`, `kept` and `outliers` for each row.

    `outliers` names the signals outside their fences; a value exactly on a fence passes. Null and
    empty texts have no words and fail the base rules, and long texts are not truncated. A null
    `lang` or `source` is a regular grouping value. Duplicate rows are counted and preserved, empty
    input returns no rows, and other columns are ignored.
    """
    metrics_df = stage(_compute_metrics(docs, F.struct("doc_id"), rules))
    counts = (f"counts.{name}" for name in COUNT_COLUMNS)
    evaluated_df = _apply_quality_rules(metrics_df, rules)
    return evaluated_df.select("row.doc_id", *counts, "base_failed", "kept", "outliers")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as kept, with all their columns.

    Computing a text's metrics costs far more than shuffling it, so they are computed once. The
    result depends only on the text, language and source, which form the key for joining it back.
    """
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    join_key = F.struct(*_group_columns(), digest).alias("case")
    # Also include heavily duplicated texts that pass, so the join can salt them to avoid skew.
    results_df = (
        _apply_quality_rules(stage(_compute_metrics(docs, join_key, rules)), rules)
        .groupBy(F.col("row").alias("case"), "kept")
        .agg(F.count("*").alias(DEMAND_COLUMN))
        .filter(~F.col("kept") | is_hot_key_candidate())
    )
    joined_df = LookupTable(results_df, "case").join(
        docs.select(F.struct("*").alias("row"), join_key)
    )
    return joined_df.filter(F.coalesce("kept", F.lit(True))).select("row.*")


def compute_group_fences(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `fences`, `n_docs` and the `grouped_by` keys for each group with its own fences."""
    levels = zip(
        _GROUPING_LEVELS,
        _compute_fences_by_level(
            _compute_metrics(docs, F.struct("doc_id"), rules), rules
        ),
    )
    tagged_dfs = (
        df.withColumn("grouped_by", F.lit(",".join(keys))) for keys, df in levels
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def compute_text_counts(text: Column) -> Column:
    """Return a struct of the `COUNT_COLUMNS` and the additional counts used by quality signals."""
    text = F.coalesce(text, F.lit(""))

    def build_counts(words: Column, characters: Column, lines: Column) -> Column:
        def count_chars_excluding(pattern: str) -> Column:
            return F.length(F.regexp_replace(characters, pattern, ""))

        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(characters),
            "n_symbols": F.length(characters) - count_chars_excluding(_SYMBOL_PATTERN),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i + 1))
            ),
            "n_capitals": F.length(characters) - count_chars_excluding(r"\p{Lu}+"),
            "n_letters": count_chars_excluding(r"[^\p{L}\p{M}]+"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return chain_transforms(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
        lambda words: F.struct(
            words.alias("words"),
            F.concat_ws("", words).alias("characters"),
            lines.alias("lines"),
        ),
        lambda parts: build_counts(parts["words"], parts["characters"], parts["lines"]),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by any sliding window that occurs more than once."""
    starts = positions(F.size(words) - _WINDOW_WORDS + 1)

    def get_window(start: Column, step: int = 1) -> list[Column]:
        return [
            F.get(words, start + offset) for offset in range(0, _WINDOW_WORDS, step)
        ]

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["text"].isin(
                F.get(sorted_windows, i - 1)["text"],
                F.get(sorted_windows, i + 1)["text"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        lengths = zip_with_next(
            duplicate_starts,
            lambda start, next_start: F.least(next_start - start, F.lit(_WINDOW_WORDS)),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)

    # Skip the sort for most texts: windows are distinct if hashes of every other word are distinct.
    hashes = F.transform(starts, lambda start: F.xxhash64(*get_window(start, step=2)))
    may_repeat = chain_transforms(
        hashes, lambda arr: F.size(F.array_distinct(arr)) < F.size(arr)
    )
    windows = F.transform(
        starts,
        lambda i: F.struct(
            F.concat_ws(" ", *get_window(i)).alias("text"), i.alias("start")
        ),
    )
    return F.when(
        may_repeat,
        chain_transforms(
            F.sort_array(windows), find_duplicate_starts, count_covered_words
        ),
    ).otherwise(0)


def _group_columns() -> list[Column]:
    return [F.col(name).cast("string").alias(name) for name in _GROUPING_LEVELS[0]]


def _compute_metrics(
    docs: DataFrame, row_key: Column, rules: QualityRules
) -> DataFrame:
    counts = pushdown_barrier(compute_text_counts(F.col("text"))).alias("counts")
    counts_df = docs.select(row_key.alias("row"), *_group_columns(), "text")
    counts_df = counts_df.select("row", "lang", "source", counts)
    n_words = F.col("counts.n_words")
    too_repetitive = (
        100 * F.col("counts.n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return counts_df.withColumn(
        "base_failed", (n_words < rules.min_words) | too_repetitive
    )


def _build_quantile_sketches(
    metrics_df: DataFrame, rules: QualityRules
) -> list[DataFrame]:
    """Compute `n_docs` and a KLL sketch per signal for each group at each of `_GROUPING_LEVELS`.

    Each task sketches its own rows. The sketches are then tree-merged, first by salt bucket, so
    that no single task has to merge them all, even for a source present in every partition.
    """
    size = rules.sketch_size
    names = [signal.name for signal in rules.signals]
    sketch_aggs = (
        F.kll_sketch_agg_float(s.value.cast("float"), size).alias(s.name)
        for s in rules.signals
    )
    sketches = (
        metrics_df.filter(~F.col("base_failed"))
        .groupBy("lang", "source", F.spark_partition_id() % _MERGE_SALT_BUCKETS)
        .agg(F.count("*").alias("n_docs"), *sketch_aggs)
    )
    level_dfs = []
    for keys in _GROUPING_LEVELS:
        merge_aggs = (F.kll_merge_agg_float(name, size).alias(name) for name in names)
        sketches = stage(
            sketches.groupBy(*keys).agg(F.sum("n_docs").alias("n_docs"), *merge_aggs)
        )
        level_dfs.append(sketches)
    return level_dfs


def _compute_fences_by_level(
    metrics_df: DataFrame, rules: QualityRules
) -> list[DataFrame]:
    """Compute `fences` and `n_docs` for sufficiently large groups at each of `_GROUPING_LEVELS`."""

    def build_fence(signal: QualitySignal) -> Column:
        has_values = F.kll_sketch_get_n_float(signal.name) > 0
        q1, q3 = (
            F.when(
                has_values, F.kll_sketch_get_quantile_float(signal.name, F.lit(rank))
            )
            for rank in (0.25, 0.75)
        )
        margin = rules.fence_spreads * F.greatest(q3 - q1, F.lit(signal.min_spread))
        low = F.when(F.lit(signal.low_is_bad), q1 - margin)
        high = F.when(F.lit(signal.high_is_bad), q3 + margin)
        return F.struct(low.alias("low"), high.alias("high")).alias(signal.name)

    fences = F.struct(*map(build_fence, rules.signals)).alias("fences")
    has_enough_docs = F.col("n_docs") >= rules.min_group_docs
    return [
        level_df.filter(has_enough_docs | (not keys)).select(*keys, "n_docs", fences)
        for keys, level_df in zip(
            _GROUPING_LEVELS, _build_quantile_sketches(metrics_df, rules)
        )
    ]


def _apply_quality_rules(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    *group_fences, corpus_fences = _compute_fences_by_level(metrics_df, rules)
    for i, (keys, level_df) in enumerate(zip(_GROUPING_LEVELS, group_fences)):
        group_key = F.struct(*keys).alias("group")
        lookup_df = level_df.select(group_key, "fences", "n_docs").toDF(
            "group", f"fences_{i}", DEMAND_COLUMN
        )
        metrics_df = (
            LookupTable(lookup_df, "group")
            .join(metrics_df.select("*", group_key))
            .drop("group")
        )
    (fences_json,) = corpus_fences.agg(F.first(F.to_json("fences"))).first()
    fallback_fences = F.from_json(
        F.lit(fences_json or "{}"), corpus_fences.schema["fences"].dataType
    )
    fences = F.coalesce(
        *(f"fences_{i}" for i in range(len(group_fences))), fallback_fences
    )

    def flag_outlier(signal: QualitySignal) -> Column:
        fence = fences[signal.name]
        return F.when(
            (signal.value < fence["low"]) | (signal.value > fence["high"]), signal.name
        )

    outliers = F.array_compact(F.array(*map(flag_outlier, rules.signals)))
    evaluated_df = metrics_df.withColumn("outliers", outliers)
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("outliers") == 0)
    )
