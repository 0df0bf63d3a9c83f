"""Splitting lines into words, and counting rows per key and tumbling window."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.columns import TIME_ORDER_COLUMNS
from tidelog.execution import get_core_count
from tidelog.functions.text import has_words, words
from tidelog.functions.times import MINUTE_MS, window_start
from tidelog.operators.lateness import with_late_flag
from tidelog.operators.running import RunningAggregatePlan, RunningSum
from tidelog.operators.skew import Sampler

# The longest run of updates that one row is expanded into.
_EXPANSION_CHUNK_SIZE = 10_000

# Usual sizes, for sampling. A word with its delimiter takes two bytes or more, so a sample is at
# most three times as large as planned.
_WORD_BYTES = 6
_LINE_BYTES = 64


def tokenize(lines: DataFrame, text: str = "line") -> DataFrame:
    """One row per word of each line, with `word_pos` and `word` in place of the text."""
    return lines.select("*", F.posexplode(words(text)).alias("word_pos", "word")).drop(
        text
    )


def aggregate_windows(
    rows: DataFrame, keys: Sequence[str], window_ms: int, *aggregates: Column
) -> DataFrame:
    """Aggregate rows by `keys` and by the `window_start` of their `event_ms`."""
    return rows.groupBy(*keys, window_start(window_ms).alias("window_start")).agg(
        *aggregates
    )


def count_windows(
    rows: DataFrame,
    keys: Sequence[str],
    window_ms: int = MINUTE_MS,
    name: str = "count",
) -> DataFrame:
    """The number of rows per key and window."""
    return aggregate_windows(rows, keys, window_ms, F.count("*").alias(name))


def with_window_end(counts: DataFrame, window_ms: int) -> DataFrame:
    """Put `window_end` after `window_start`."""
    columns: list[Column | str] = list(counts.columns)
    end = (F.col("window_start") + window_ms).alias("window_end")
    columns.insert(counts.columns.index("window_start") + 1, end)
    return counts.select(columns)


def count_words(lines: DataFrame) -> DataFrame:
    """Each word's `word_count` over all lines of a table or stream."""
    return tokenize(lines).groupBy("word").agg(F.count("*").alias("word_count"))


def count_words_in_windows(lines: DataFrame, window_ms: int = MINUTE_MS) -> DataFrame:
    """Each word's `word_count` per `window_start`."""
    return count_windows(tokenize(lines), ["word"], window_ms, "word_count")


def count_on_time_and_late_words(
    lines: DataFrame, window_ms: int = MINUTE_MS, grace_ms: int | None = None
) -> DataFrame:
    """Each word's occurrences per window that arrived within the grace period, and after it."""
    marked = with_late_flag(lines.filter(has_words("line")), window_ms, grace_ms)
    overdue = F.col("overdue")
    return (
        tokenize(marked)
        .groupBy("word", "window_start")
        .agg(
            F.count_if(~overdue).alias("kept_count"),
            F.count_if(overdue).alias("dropped_count"),
        )
    )


def count_document_words(documents: DataFrame, text: str) -> DataFrame:
    """Each word's `word_count`, and the `document_count` of rows that hold it.

    Each row yields its words and then its distinct words, so only totals per word are shuffled.
    """
    is_occurrence = F.col("place") < F.col("length")
    return (
        documents.select(words(text).alias("words"))
        .select(F.array_size("words").alias("length"), "words")
        .select("length", F.posexplode(F.concat("words", F.array_distinct("words"))))
        .toDF("length", "place", "word")
        .groupBy("word")
        .agg(
            F.count_if(is_occurrence).alias("word_count"),
            F.count_if(~is_occurrence).alias("document_count"),
        )
    )


def roll_up_words(lines: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    """Word counts for each `window_ms`. The lines are counted once, at the smallest size."""
    sizes = sorted(set(window_sizes))
    if any(larger % smaller for smaller, larger in pairwise(sizes)):
        raise ValueError(f"each window size must divide the next larger one: {sizes}")
    windows = [
        F.struct(
            F.lit(size).cast("bigint").alias("window_ms"),
            window_start(size, "window_start").alias("window_start"),
        )
        for size in sizes
    ]
    return (
        count_words_in_windows(lines, sizes[0])
        .select("word", "word_count", F.inline(F.array(*windows)))
        .groupBy("window_ms", "word", "window_start")
        .agg(F.sum("word_count").alias("word_count"))
    )


def with_running_token_count(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The lines' tokens, with `running_count`, which numbers each key's from 1 in time order.

    Hot keys are found in a sample of the lines, so the tokens go straight into their shuffle.
    """
    tokens = tokenize(lines)
    order = [*TIME_ORDER_COLUMNS, "word_pos"]
    counting = RunningAggregatePlan(
        tokens,
        keys,
        order,
        build_token_sampler(lines),
        running_count=RunningSum(F.lit(1)),
    )
    return counting.over(tokens).withColumn("running_count", F.col("running_count") + 1)


def build_token_sampler(lines: DataFrame) -> Sampler:
    """Draws every token with the same chance, but splits only a share of the lines.

    A long line is drawn more often and then thinned, so that one can't pass for a hot key.
    """
    size = F.octet_length("line")

    def draw(share: float) -> DataFrame:
        chance = F.least(share * (1 + size / _LINE_BYTES), F.lit(1.0))
        drawn = lines.withColumn("_chance", chance).filter(F.rand(0) < F.col("_chance"))
        # A task adds its number to the seed, so the two seeds lie far apart.
        return (
            tokenize(drawn)
            .filter(F.rand(1 << 32) * F.col("_chance") < share)
            .drop("_chance")
        )

    return Sampler(int(lines.agg(F.sum(1 + size / _WORD_BYTES)).first()[0] or 0), draw)


def explode_count_changes(changes: DataFrame) -> DataFrame:
    """Expand a rise from `previous_count` to `count` into one row for each `count` on the way.

    A large rise is cut into runs, which are expanded in different tasks.
    """
    firsts = F.sequence(
        F.col("previous_count") + 1, F.col("count"), F.lit(_EXPANSION_CHUNK_SIZE)
    )
    runs = changes.withColumn("_first", F.explode(firsts))
    last = F.least(F.col("_first") + (_EXPANSION_CHUNK_SIZE - 1), F.col("count"))
    return (
        runs.repartition(get_core_count(runs.sparkSession), *runs.columns)
        .withColumn("count", F.explode(F.sequence("_first", last)))
        .drop("_first", "previous_count")
    )
