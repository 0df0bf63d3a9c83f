"""Word frequency reports. Late records are counted in their event-time window."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.functions.times import DAY_MS, HOUR_MS, window_start
from tidelog.operators.counts import count_words_in_windows, tokenize

# A frequent-items sketch tracking n items has a maximum error of _SKETCH_ERROR * total / n.
_SKETCH_ERROR = 3.5 * 0.75

# Each scan task builds one sketch per day. Sketches are merged in this many groups, then by day.
_MERGE_GROUPS = 1_024


def get_top_words(lines_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most frequent non-empty words per hour with their `share` of the hourly total."""
    hourly_counts_df = _count_words_per_hour(lines_df).filter(F.col("word") != "")
    totals_df = hourly_counts_df.groupBy("hour_start").agg(
        F.sum("word_count").alias("total")
    )
    share = (F.col("word_count") / F.col("total")).alias("share")
    return (
        _get_top_n_per_hour(hourly_counts_df, F.col("word_count"), top_n)
        .join(totals_df, "hour_start")
        .select("hour_start", "word_rank", "word", "word_count", share)
    )


def trending_words(
    lines_df: DataFrame, top_n: int = 10, min_count: int = 5, min_growth: float = 2.0
) -> DataFrame:
    """Return the top non-empty words per hour by `growth`: count / (previous hour's count + 1)."""
    previous_hour_window = (
        Window.partitionBy("word")
        .orderBy("hour_start")
        .rangeBetween(-HOUR_MS, -HOUR_MS)
    )
    trending_df = (
        _count_words_per_hour(lines_df)
        .filter(F.col("word") != "")
        .withColumn(
            "previous_count",
            F.coalesce(F.sum("word_count").over(previous_hour_window), F.lit(0)),
        )
        .withColumn("growth", F.col("word_count") / (F.col("previous_count") + 1))
        .filter((F.col("word_count") >= min_count) & (F.col("growth") >= min_growth))
    )
    return _get_top_n_per_hour(trending_df, F.col("growth"), top_n).select(
        "hour_start", "word_rank", "word", "word_count", "previous_count", "growth"
    )


def vocabulary_growth(lines_df: DataFrame) -> DataFrame:
    """Count total, distinct and new words per hour, with the cumulative `vocabulary_size`."""
    first_hour = F.min("hour_start").over(Window.partitionBy("word"))
    hourly_stats_df = (
        _count_words_per_hour(lines_df)
        .withColumn("is_new", F.col("hour_start") == first_hour)
        .groupBy("hour_start")
        .agg(
            F.sum("word_count").alias("word_count"),
            F.count("*").alias("distinct_words"),
            F.count_if("is_new").alias("new_words"),
        )
    )
    # An unpartitioned window is safe here: there is one row per hour regardless of log size.
    cumulative_window = Window.orderBy("hour_start")
    return hourly_stats_df.withColumn(
        "vocabulary_size", F.sum("new_words").over(cumulative_window)
    )


def find_heavy_hitters(lines_df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find each day's frequent words and their `count_estimate` using bounded-size sketches.

    The estimation error is at most `min_share / 4` of the day's `total_words`, so every word with
    a share of at least `min_share` is reported, and none with a share below `min_share / 2`.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(_SKETCH_ERROR / (min_share / 4))
    return (
        tokenize(lines_df)
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy(window_start(DAY_MS).alias("day_start"), "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("words"),
        )
        .groupBy("day_start")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("words").alias("total_words"),
        )
        .select(
            "day_start",
            F.expr(
                f"inline(approx_top_k_estimate(sketch, {top_k})) AS (word, count_estimate)"
            ),
            "total_words",
        )
        .filter(F.col("count_estimate") >= F.col("total_words") * (0.75 * min_share))
    )


def _count_words_per_hour(lines_df: DataFrame) -> DataFrame:
    return count_words_in_windows(lines_df, HOUR_MS).withColumnRenamed(
        "window_start", "hour_start"
    )


def _get_top_n_per_hour(
    hourly_counts_df: DataFrame, score: Column, top_n: int
) -> DataFrame:
    """Return the `top_n` words per hour by `score`.

    Spark also applies the rank limit before the shuffle, so no task receives an hour's full
    vocabulary.
    """
    rank_window = Window.partitionBy("hour_start").orderBy(score.desc(), "word")
    ranked_df = hourly_counts_df.withColumn(
        "word_rank", F.row_number().over(rank_window)
    )
    return ranked_df.filter(F.col("word_rank") <= top_n)
