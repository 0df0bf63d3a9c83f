"""Helpers for the free-form string labels in a device document's `meta` map."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def labels(**values: Column) -> Column:
    """Build a map of the given values cast to strings, preserving argument order."""
    return F.map_from_arrays(
        F.lit(list(values)),
        F.array(*(value.cast("string") for value in values.values())),
    )


def with_label(meta: Column, name: str, value: Column) -> Column:
    """Add or replace one label in `meta`. A null map is treated as empty."""
    label = labels(**{name: value})
    other_labels = F.map_filter(meta, lambda key, _: key != name)
    return F.coalesce(F.map_concat(other_labels, label), label)


def format_labels(meta: Column | str) -> Column:
    """Format labels as comma-separated `key=value` pairs sorted by key; null for a null map."""
    pairs = F.transform(
        F.sort_array(F.map_entries(meta)),
        lambda entry: F.concat(
            entry["key"], F.lit("="), F.coalesce(entry["value"], F.lit("null"))
        ),
    )
    return F.array_join(pairs, ",")
