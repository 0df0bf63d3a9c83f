"""Skew-resistant running aggregates over preceding rows.

`with_running_aggregates` is equivalent to a window frame from UNBOUNDED PRECEDING to 1 PRECEDING.
A plain window sorts each group in a single task. Here, hot groups are split into slices: each slice
is pre-aggregated, the partial aggregates of preceding slices are prepended to it as carry-over
rows, and the window is then evaluated per slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidelog.operators.skew import (
    SLICE_COLUMN,
    SLICE_COUNT_COLUMN,
    Sampler,
    plan_slices,
)

_IS_ROW = "_is_row"
_SCOPE = "_scope"
_INITIAL_STATE_SLICE = -1


@dataclass(frozen=True)
class RunningAggregate:
    """Base class for an aggregate over preceding rows. Null values are ignored.

    `per` lists additional columns to partition by. `start` is the optional initial state, with the
    group keys, the `per` columns and `value`, and one row per combination of keys and `per` columns.
    """

    value: Column
    per: tuple[str, ...] = ()
    start: DataFrame | None = None

    def running(self, values: Column) -> Column:
        """Return the aggregate expression for ordered input."""
        raise NotImplementedError

    def summary(self, values: Column, sort_key: Column) -> Column:
        """Return the aggregate expression for unordered input."""
        return self.running(values)

    def finish(self, result: Column) -> Column:
        return result


class RunningSum(RunningAggregate):
    """Sum of the preceding values, or 0 if there are none."""

    def running(self, values: Column) -> Column:
        return F.sum(values)

    def finish(self, result: Column) -> Column:
        return F.coalesce(result, F.lit(0))


class RunningMax(RunningAggregate):
    """Maximum of the preceding values, or null if there are none."""

    def running(self, values: Column) -> Column:
        return F.max(values)


class RunningLast(RunningAggregate):
    """Last non-null preceding value, or null if there is none."""

    def running(self, values: Column) -> Column:
        return F.last(values, ignorenulls=True)

    def summary(self, values: Column, sort_key: Column) -> Column:
        return F.max_by(values, F.when(values.isNotNull(), sort_key))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows with the same `keys`.

    `order_by` should have no ties within a group. All aggregates share one shuffle of `df`. The
    input and initial state are read more than once, so cache or stage them if they are expensive.
    """
    return RunningAggregatePlan(df, keys, order_by, **aggregates).over(df)


class RunningAggregatePlan:
    """Separates the planning and execution steps of `with_running_aggregates`.

    Columns may be added between the two steps, so several passes can be planned from one
    materialized input and then chained, without computing or materializing one pass to plan the
    next. With a `sampler`, planning doesn't evaluate the input at all.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sampler: Sampler | None = None,
        /,
        **aggregates: RunningAggregate,
    ):
        self._keys = keys
        self._order = order_by
        self._measures = aggregates
        self._planned = _with_aggregate_inputs(df, keys, aggregates)
        num_sorts = len({agg.per for agg in aggregates.values()}) or 1
        self._slicing = plan_slices(self._planned, keys, order_by, sampler, num_sorts)

    @property
    def has_hot_groups(self) -> bool:
        return self._slicing.cuts is not None

    def over(self, df: DataFrame) -> DataFrame:
        keys = self._keys
        order_by = self._order
        aggregates = self._measures
        slice_plan = self._slicing
        sliced_df = slice_plan.assign(_with_aggregate_inputs(df, keys, aggregates))
        if self.has_hot_groups:
            carry_over_df = _build_carry_over_rows(
                slice_plan.assign(self._planned), keys, order_by, aggregates
            )
            is_data_or_unsliced = F.col(_IS_ROW).isNotNull() | (
                F.col(SLICE_COUNT_COLUMN) == 1
            )
            sliced_df = _union_by_name(
                sliced_df.filter(is_data_or_unsliced), carry_over_df
            )

        # Initial state and carry-over rows are null in all sort columns, so they sort first.
        results = {}
        for name, agg in aggregates.items():
            window = _earlier([*agg.per, *slice_plan.group], [*order_by, _IS_ROW])
            results[name] = agg.finish(agg.running(F.col(_input(name))).over(window))
        return (
            sliced_df.repartition(slice_plan.tasks, *slice_plan.group)
            .withColumns(results)
            .filter(_IS_ROW)
            .select(*df.columns, *aggregates)
        )


def _with_aggregate_inputs(
    df: DataFrame, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Add an input column for each aggregate and append any initial state rows."""
    inputs_df = df.withColumns(
        {
            _IS_ROW: F.lit(True),
            **{_input(name): agg.value for name, agg in aggregates.items()},
        }
    )
    initial_state_dfs = [
        agg.start.select(
            *keys,
            *agg.per,
            F.lit(_scope(agg, aggregates)).alias(_SCOPE),
            F.col("value").alias(_input(name)),
        )
        for name, agg in aggregates.items()
        if agg.start is not None
    ]
    return _union_by_name(inputs_df, *initial_state_dfs)


def _build_carry_over_rows(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Aggregate the initial state and preceding slices for each slice of a hot group."""
    is_hot = F.col(SLICE_COUNT_COLUMN) > 1
    is_data_row = F.col(_IS_ROW).isNotNull()
    slice_keys = [*keys, SLICE_COLUMN]
    subkeys = _get_subkeys(aggregates)
    subkey_sets = dict.fromkeys(tuple(sorted(agg.per)) for agg in aggregates.values())
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    partials_df = (
        sliced_df.filter(is_hot & is_data_row)
        .groupingSets(
            [[*slice_keys, *subkey_set] for subkey_set in subkey_sets],
            *slice_keys,
            *subkeys,
        )
        .agg(
            F.grouping_id().alias(_SCOPE),
            *(
                agg.summary(F.col(_input(name)), sort_key).alias(_input(name))
                for name, agg in aggregates.items()
            ),
        )
    )
    if any(agg.start is not None for agg in aggregates.values()):
        initial_df = sliced_df.filter(is_hot & ~is_data_row).withColumn(
            SLICE_COLUMN, F.lit(_INITIAL_STATE_SLICE)
        )
        partials_df = partials_df.unionByName(initial_df.select(partials_df.columns))

    preceding_slices = _earlier([*subkeys, *keys, _SCOPE], [SLICE_COLUMN])
    inputs = {
        _input(name): F.when(
            F.col(_SCOPE) == _scope(agg, aggregates),
            agg.running(F.col(_input(name))).over(preceding_slices),
        )
        for name, agg in aggregates.items()
    }
    has_value = reduce(or_, (F.col(name).isNotNull() for name in inputs))
    return partials_df.withColumns(inputs).filter(
        (F.col(SLICE_COLUMN) >= 0) & has_value
    )


def _get_subkeys(aggregates: dict[str, RunningAggregate]) -> list[str]:
    return sorted({key for agg in aggregates.values() for key in agg.per})


def _scope(agg: RunningAggregate, aggregates: dict[str, RunningAggregate]) -> int:
    """Return the `grouping_id` of the aggregate's grouping set: one bit per excluded subkey."""
    subkeys = reversed(_get_subkeys(aggregates))
    return sum(1 << bit for bit, key in enumerate(subkeys) if key not in agg.per)


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _earlier(partition_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _input(name: str) -> str:
    return f"_{name}_input"
