"""Tests for the lookup joins and cumulative array aggregates shared by several operators."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, count_shuffles
from tests.llm.corpus import table
from tidelog.llm.arrays import cumulative_max, cumulative_sum
from tidelog.llm.lookups import LookupTable


def make_skewed_lookup(spark):
    return LookupTable(
        table(
            spark, [(0, "hot", 20), (1, "cold", 1)], "key long, v string, demand long"
        ),
        "key",
    )


def test_small_lookup_join_avoids_shuffle(spark):
    assert (
        count_shuffles(make_skewed_lookup(spark).join(spark.range(9).toDF("key"))) == 0
    )


@pytest.mark.parametrize(
    ("how", "keys"), [("left", [0, 1, 2]), ("inner", [0, 1]), ("left_anti", [2])]
)
def test_salted_join_does_not_drop_or_duplicate_rows(spark, salted_lookups, how, keys):
    df = spark.range(0, 60, 1, 6).select((F.col("id") % 3).alias("key"))
    joined_df = make_skewed_lookup(spark).join(df, how)
    assert_same_rows(joined_df.groupBy("key").count(), [(key, 20) for key in keys])


def test_cumulative_aggregates_across_block_boundaries(spark):
    rows = [
        ([n * 7 % 1_000 for n in range(size)],) for size in (0, 1, 255, 256, 257, 700)
    ]
    values_col = F.col("values")
    df = table(spark, rows, "values array<int>")
    result_df = df.select(
        values_col, cumulative_sum(values_col), cumulative_max(values_col)
    )
    for values, running_sums, running_maxima in result_df.collect():
        assert running_sums == list(accumulate(values, initial=0))
        assert running_maxima == list(accumulate(values, max, initial=0))
