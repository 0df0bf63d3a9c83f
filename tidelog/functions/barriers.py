"""Optimizer barriers that stop Spark from re-evaluating an expensive expression per reference."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(column: Column) -> Column:
    """Wrap a column in a generator to block predicate pushdown from downstream filters and joins.

    A filter on a regular column is pushed down, inlining the column's full expression at every
    reference. A filter on a generator's output stays above the generator. Values are unchanged.
    """
    return F.explode(F.array(column))


def chain_transforms(value: Column, *steps: Callable[[Column], Column]) -> Column:
    """Apply functions in sequence, evaluating each input once however often it is referenced.

    Higher-order functions are interpreted rather than code-generated, so use this only for
    expressions that run on few rows.
    """
    wrapped = F.array(value)
    for step in steps:
        wrapped = F.transform(wrapped, step)
    return wrapped[0]
