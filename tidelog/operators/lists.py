"""Aggregate each group's items into an ordered, comma-separated list."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.operators.skew import SLICE_COLUMN, plan_slices

SEGMENT_SCHEMA = "segment int, item_count bigint, items string"


def build_list_segments(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], item: Column
) -> DataFrame:
    """Build each group's list as one or more rows of `segment`, `item_count` and `items`.

    Long lists are sorted and concatenated across multiple tasks. A segmented list has no size limit.
    """
    slice_plan = plan_slices(df, keys, order_cols)
    return (
        slice_plan.assign(df)
        .repartition(slice_plan.tasks, *slice_plan.group)
        .withColumn("_item", item)
        .groupBy(*keys, SLICE_COLUMN)
        .agg(
            F.count("*").alias("item_count"),
            _concat_in_order("_item", order_cols).alias("items"),
        )
        .withColumnRenamed(SLICE_COLUMN, "segment")
    )


def merge_list_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Concatenate each group's segments into one row. Spark limits the resulting string to 2 GB."""
    return segments.groupBy(*keys).agg(
        F.sum("item_count").alias("item_count"),
        _concat_in_order("items", ["segment"]).alias("items"),
    )


def _concat_in_order(text_col: str, order_cols: Sequence[str]) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_cols, text_col)))[text_col], ","
    )
