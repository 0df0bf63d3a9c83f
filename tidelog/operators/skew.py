"""Skew handling that splits groups too large for one task into ordered slices.

Slice boundaries come from a sample, so slices are balanced regardless of the distribution of keys,
timestamps and offsets. Sampling affects only partitioning, never results. Inputs are read more
than once and should be cached or staged.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.execution import get_core_count, estimate_size_bytes
from tidelog.functions.barriers import pushdown_barrier

SLICE_COLUMN = "_slice"
SLICE_COUNT_COLUMN = "_slice_count"

# A group is hot if it has well over one core's share of the rows, or is too large for one task.
# This setting overrides the threshold with an explicit row count.
HOT_GROUP_ROWS_SETTING = "spark.tidelog.hotGroupRows"
_SKEW_FACTOR = 1.5
_MIN_HOT_ROWS = 20_000

# Skew detection costs a count and a sample per micro-batch, so batches up to this size skip it.
_SMALL_BATCH_BYTES = 16 << 20

# Number of slices for a group at the hot threshold. Larger groups get more.
_SLICES_PER_HOT_GROUP = 6
_SAMPLES_PER_SLICE = 16

# Several tasks per core balance the load when groups hash to the same partition. A cluster that is
# still starting reports few cores, so a minimum is assumed.
_TASKS_PER_CORE = 2
_MIN_CORES = 8
_MIN_TASK_ROWS = 10_000

# Target rows per task across all its sorts, roughly 100 MB of events. Larger inputs get more
# tasks. A task can receive a few times this many when groups hash to the same partition.
MAX_SORTED_ROWS = 500_000

# Approximate cap on the sampled rows collected to compute boundaries. Each is a few numbers wide.
_MAX_SAMPLES = 2_000_000


@dataclass(frozen=True)
class Sampler:
    """An estimated row count and a `draw` function that samples without computing the full input."""

    total: int
    draw: Callable[[float], DataFrame]


@dataclass(frozen=True)
class SlicePlan:
    """Slice boundaries for a DataFrame's hot groups. `cuts` is None if there are no hot groups."""

    keys: Sequence[str]
    order: Sequence[str]
    tasks: int
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @property
    def group(self) -> list[str]:
        """The columns that identify a slice.

        `SLICE_COLUMN` is omitted when constant. The optimizer would drop it from windows and
        groupings but not from a repartition, causing a second shuffle.
        """
        return list(self.keys) if self.cuts is None else [*self.keys, SLICE_COLUMN]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN`, which is non-decreasing in `order`, and `SLICE_COUNT_COLUMN`."""
        if self.cuts is None:
            return df.withColumns(
                {SLICE_COLUMN: F.lit(0), SLICE_COUNT_COLUMN: F.lit(1)}
            )
        sort_key = F.struct(*self.order)
        sliced_df = with_bucket_index(
            self._with_cuts(df), SLICE_COLUMN, "_cuts", sort_key, self.most_cuts
        )
        return sliced_df.select(
            *df.columns,
            SLICE_COUNT_COLUMN,
            pushdown_barrier(F.col(SLICE_COLUMN)).alias(SLICE_COLUMN),
        )

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per slice of its group, adding `SLICE_COLUMN`."""
        slice_index = F.explode(F.sequence(F.lit(0), F.col(SLICE_COUNT_COLUMN) - 1))
        return self._with_cuts(table).select(
            *table.columns, slice_index.alias(SLICE_COLUMN)
        )

    def _with_cuts(self, df: DataFrame) -> DataFrame:
        return (
            df.join(
                F.broadcast(self.cuts),
                _group_hash(self.keys) == F.col("_group"),
                "left",
            )
            .withColumn(
                SLICE_COUNT_COLUMN, F.coalesce(F.array_size("_cuts"), F.lit(0)) + 1
            )
            .drop("_group")
        )


def with_bucket_index(
    df: DataFrame, name: str, boundaries_col: str, value: Column, max_boundaries: int
) -> DataFrame:
    """Add column `name` with the number of boundaries less than or equal to `value`.

    Uses a bitwise binary search over a sorted array of at most `max_boundaries` elements.
    """
    df = df.withColumn(name, F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = F.col(name) + (1 << bit)
        should_advance = F.get(boundaries_col, candidate - 1) <= value
        df = df.withColumn(
            name, F.when(should_advance, candidate).otherwise(F.col(name))
        )
    return df


def plan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sampler: Sampler | None = None,
    num_sorts: int = 1,
) -> SlicePlan:
    """Choose the task count and the slice boundaries for hot groups. Other groups are not split.

    The `order_by` columns must be fixed-width, and rows that tie on them stay in the same slice.
    A task holds one copy of its rows per sort, so a higher `num_sorts` means fewer rows per task.
    """
    spark = df.sparkSession
    cores = max(get_core_count(spark), _MIN_CORES)
    configured_threshold = spark.conf.get(HOT_GROUP_ROWS_SETTING, None)
    if configured_threshold is None and _is_small_batch(df):
        return SlicePlan(keys, order_by, cores)
    sampler = sampler or Sampler(
        df.count(), lambda fraction: df.sample(fraction, seed=0)
    )
    total = sampler.total
    rows_per_task = MAX_SORTED_ROWS // num_sorts
    num_tasks = max(
        min(_TASKS_PER_CORE * cores, total // _MIN_TASK_ROWS + 2),
        total // rows_per_task + 1,
    )
    default_threshold = int(
        min(
            max(_SKEW_FACTOR * total / cores, _MIN_HOT_ROWS),
            _SKEW_FACTOR * rows_per_task,
        )
    )
    hot_threshold = int(configured_threshold or default_threshold)
    if total <= hot_threshold:
        return SlicePlan(keys, order_by, num_tasks)

    min_rows_per_slice = total * _SAMPLES_PER_SLICE // _MAX_SAMPLES + 1
    rows_per_slice = max(hot_threshold // _SLICES_PER_HOT_GROUP, min_rows_per_slice)
    step = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample_df = sampler.draw(step / rows_per_slice).select(
        _group_hash(keys).alias("_group"), *order_by
    )
    boundaries = _compute_hot_group_boundaries(sample_df.toArrow(), step)
    if boundaries.num_rows == 0:
        return SlicePlan(keys, order_by, num_tasks)
    # Building from local data keeps the boundaries stable across uses, even if a resample would differ.
    return SlicePlan(
        keys,
        order_by,
        num_tasks,
        spark.createDataFrame(boundaries),
        max(map(len, boundaries["_cuts"])),
    )


def _is_small_batch(df: DataFrame) -> bool:
    """Return whether `df` is a streaming micro-batch small enough to sort quickly in one task."""
    query_id = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return query_id is not None and estimate_size_bytes(df) <= _SMALL_BATCH_BYTES


def _compute_hot_group_boundaries(sample: pa.Table, step: int) -> pa.Table:
    """Return each hot `_group` in the sample, with every `step`-th sort key as its `_cuts`."""
    sort_order = [(name, "ascending") for name in sample.column_names]
    sorted_sample = sample.sort_by(sort_order, null_placement="at_start")
    sort_keys = sorted_sample.drop_columns("_group").to_struct_array()
    groups, starts, sizes = np.unique(
        sorted_sample["_group"], return_index=True, return_counts=True
    )
    is_hot = sizes > step * _SLICES_PER_HOT_GROUP
    boundaries = [
        sort_keys[start + step : start + size : step].to_pylist()
        for start, size in zip(starts[is_hot], sizes[is_hot])
    ]
    return pa.table(
        {
            "_group": groups[is_hot],
            "_cuts": pa.array(boundaries, pa.list_(sort_keys.type)),
        }
    )


def skew_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join `df` to a table with few rows per key, salting the hot keys of `df`.

    Adaptive query execution can't split a hot key when the other side was just aggregated by that
    key, so hot keys are sliced by `spread_by` and their `table` rows are replicated for each slice.
    """
    slice_plan = plan_slices(df, keys, spread_by)
    if slice_plan.cuts is None:
        return df.join(table, list(keys), how)
    joined_df = slice_plan.assign(df).join(
        slice_plan.replicate(table), [*keys, SLICE_COLUMN], how
    )
    return joined_df.drop(SLICE_COLUMN, SLICE_COUNT_COLUMN)


def _group_hash(keys: Sequence[str]) -> Column:
    """Hash keys to a fixed-width group ID. Collisions only cause groups to share boundaries."""
    return F.xxhash64(*keys)
