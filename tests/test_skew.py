"""Tests that running aggregates and joins give the same results however hot keys are sliced."""

import random

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, count_shuffles
from tests.measuring import rows_moved
from tidelog.operators import broadcasts, counts, skew
from tidelog.operators.lists import build_list_segments, merge_list_segments
from tidelog.operators.running import (
    RunningMax,
    RunningLast,
    RunningAggregatePlan,
    RunningSum,
    with_running_aggregates,
)


def generate_random_rows(count: int) -> list[tuple]:
    rng = random.Random(3)
    keys = ["hot"] * 5 + ["a", "", None]
    kinds = ["x", "y", None]
    return [
        (rng.choice(keys), rng.choice(kinds), rng.choice([0, 0, 0, 1, 2**40]), n, value)
        for n, value in enumerate(rng.choices([None, *range(-5, 50)], k=count))
    ]


def create_df(spark, rows):
    schema = "key string, kind string, time bigint, n bigint, amount bigint"
    return spark.createDataFrame(rows, schema)


def test_running_aggregates_match_python_reference(spark, any_slices):
    rows = generate_random_rows(300)
    amount = F.col("amount")
    result = with_running_aggregates(
        create_df(spark, rows),
        ["key"],
        ["time", "n"],
        total=RunningSum(amount),
        greatest=RunningMax(amount),
        latest_of_kind=RunningLast(amount, per=("kind",)),
    )
    expected = []
    sorted_rows = sorted(rows, key=lambda row: row[2:4])
    for index, row in enumerate(sorted_rows):
        preceding = [
            r for r in sorted_rows[:index] if r[0] == row[0] and r[4] is not None
        ]
        amounts = [r[4] for r in preceding]
        same_kind = [r[4] for r in preceding if r[1] == row[1]]
        expected.append(
            (*row, sum(amounts), max(amounts, default=None), [None, *same_kind][-1])
        )
    assert_same_rows(result, expected)


def test_initial_values_apply_across_all_slices(spark, any_slices):
    df = spark.range(40).withColumn("key", F.lit("hot"))
    start_df = spark.createDataFrame(
        [("hot", 100), ("absent", 5)], "key string, value bigint"
    )
    result = with_running_aggregates(
        df,
        ["key"],
        ["id"],
        total=RunningSum(F.lit(1), start=start_df),
        last=RunningLast(df.id, start=start_df),
    )
    assert_same_rows(
        result, [(n, "hot", 100 + n, n - 1 if n else 100) for n in range(40)]
    )


def test_shuffles_once_without_hot_keys(spark):
    df = create_df(spark, generate_random_rows(50))
    amount = F.col("amount")
    aggregates = {
        "total": RunningSum(amount),
        "latest_of_kind": RunningLast(amount, per=("kind",)),
    }
    assert (
        count_shuffles(with_running_aggregates(df, ["key"], ["n"], **aggregates)) == 1
    )
    assert (
        count_shuffles(
            merge_list_segments(
                build_list_segments(df, ["key"], ["n"], df.kind), ["key"]
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "time",
    ["0L", "id * id * 1000", "if(id % 50 = 0, id * 1000000, 7)"],
    ids=["tied", "sparse", "burst"],
)
def test_hot_key_is_sliced_evenly(spark, time):
    num_rows = 90_000
    df = spark.range(num_rows).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", f"{time} AS time", "id"
    )
    sliced_df = skew.plan_slices(df, ["key"], ["time", "id"]).assign(df)
    max_slice_rows = (
        sliced_df.groupBy("key", skew.SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_rows < num_rows / 12
    assert sliced_df.where(
        (F.col("key") >= 0) & (F.col(skew.SLICE_COUNT_COLUMN) > 1)
    ).isEmpty()


def test_additional_sorts_lower_hot_key_threshold(spark):
    df = spark.range(4_800_000).selectExpr(
        "id", "id % 16 AS key", "1 AS a", "2 AS b", "3 AS c"
    )
    one = F.lit(1)
    subgroup_sums = {f"per_{name}": RunningSum(one, per=(name,)) for name in "abc"}
    assert not RunningAggregatePlan(
        df, ["key"], ["id"], total=RunningSum(one)
    ).has_hot_groups
    assert RunningAggregatePlan(
        df, ["key"], ["id"], total=RunningSum(one), **subgroup_sums
    ).has_hot_groups


def make_skewed_lines(spark):
    """Return a DataFrame with 30,000 three-word lines and one 20,000-word line."""
    return spark.range(30_001).selectExpr(
        "id AS event_ms",
        "0L AS log_partition",
        "id AS log_offset",
        "if(id = 0, repeat('long ', 20000), concat('the a', id, ' b', id)) AS line",
    )


def test_token_sampling_rate_is_independent_of_line_length(spark):
    sample_df = counts.build_token_sampler(make_skewed_lines(spark)).draw(0.02)
    sampled_counts = dict(sample_df.groupBy("word").count().collect())
    assert (sampled_counts["the"], sampled_counts["long"]) == pytest.approx(
        (600, 400), rel=0.2
    )


def test_running_token_count_shuffles_once_without_staging(spark):
    with rows_moved(spark) as metrics:
        tokens_pdf = counts.with_running_token_count(
            make_skewed_lines(spark), ["word"]
        ).toPandas()
    assert metrics["written"] == 0 and metrics["shuffled"] < 1.01 * len(tokens_pdf)
    hot_pdf = tokens_pdf[tokens_pdf.word == "the"]
    assert (
        len(hot_pdf) == 30_000 and (hot_pdf.running_count == hot_pdf.log_offset).all()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, tiny_slices, how):
    df = create_df(spark, generate_random_rows(200))
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("", 2), (None, 3)], "key string, label int"
    )
    expected_df = df.join(lookup_df, "key", how)
    salted_df = skew.skew_join(df, lookup_df, ["key"], ["n"], how)
    assert_same_rows(
        salted_df.select(expected_df.columns),
        [tuple(row) for row in expected_df.collect()],
    )


def test_skew_join_handles_tens_of_thousands_of_slices(spark, tiny_slices):
    df = spark.range(120_000).withColumn("key", F.least("id", F.lit(1)))
    assert skew.plan_slices(df, ["key"], ["id"]).most_cuts > 2**15
    joined_df = skew.skew_join(df, df.groupBy("key").count(), ["key"], ["id"])
    assert_same_rows(
        joined_df.groupBy("count").agg(F.count("*")), [(1, 1), (119_999, 119_999)]
    )


def test_long_list_is_segmented_and_merged_in_order(spark, tiny_slices):
    df = spark.range(5_000).withColumn("key", F.lit("hot"))
    segments_df = build_list_segments(df, ["key"], ["id"], F.col("id").cast("string"))
    assert segments_df.agg(F.max("item_count")).first()[0] < 1_000
    expected_list = ",".join(map(str, range(5_000)))
    assert_same_rows(
        merge_list_segments(segments_df, ["key"]), [("hot", 5_000, expected_list)]
    )


def test_table_above_row_threshold_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(broadcasts, "MAX_SMALL_ROWS", 10)
    assert broadcasts.collect_if_small(spark.range(10)).count() == 10
    large_df = spark.range(11)
    assert broadcasts.broadcast_if_small(large_df) is large_df
