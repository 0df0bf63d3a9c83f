"""Array expressions that run in roughly linear time in the document length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidelog.functions.barriers import chain_transforms

CombineFn = Callable[[Column, Column], Column]

_SCAN_BLOCK_SIZE = 256


def positions(count: Column) -> Column:
    """Return the integers in `[0, count)`, or an empty array if `count` isn't positive."""
    empty_array = F.array().cast("array<int>")
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(empty_array)


def zip_with_next(values: Column, combine: CombineFn) -> Column:
    """Combine each element with the next one. The last element is combined with null.

    `values` is re-evaluated per element, so it should be a column reference or a lambda variable.
    """
    return F.transform(values, lambda x, i: combine(x, F.get(values, i + 1)))


def cumulative_sum(values: Column) -> Column:
    """Return the n + 1 prefix sums of an array of n integers, starting with 0."""
    return _prefix_scan(values, lambda acc, x: acc + x)


def cumulative_max(values: Column) -> Column:
    """Return the n + 1 running maxima of an array of n integers, with 0 as the initial value."""
    return _prefix_scan(values, lambda acc, x: F.greatest(acc, x))


def _prefix_scan(values: Column, combine: CombineFn) -> Column:
    """Compute a prefix scan from 0, working in blocks because each append copies the array."""

    def scan(block: Column, initial: Column) -> Column:
        return F.aggregate(
            block,
            F.array(initial).cast("array<int>"),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def split_into_blocks(arr: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(arr) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(starts, lambda start: F.slice(arr, start, _SCAN_BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        carries = F.slice(scan(block_totals, F.lit(0)), 1, F.size(blocks))
        scanned = F.zip_with(
            blocks,
            carries,
            lambda block, carry: F.slice(scan(block, carry), 2, _SCAN_BLOCK_SIZE),
        )
        return F.concat(F.array(F.lit(0)), F.flatten(scanned))

    return chain_transforms(values, split_into_blocks, scan_blocks)
