"""Utilities for running Python functions over Arrow batches on the executors."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from typing import Any, TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tidelog.storage.folders import Folder
from tidelog.storage.scratch import create_app_scoped_folder

T = TypeVar("T")

# Maximum number of rows materialized as Python objects at a time.
_SLICE_ROWS = 256

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def encode_utf8(text: Column | str) -> Column:
    """Encode a string column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def map_values(func: Callable[[Any], Any], result_type: str, column: Column) -> Column:
    """Apply a function to each value of a column. Suitable for large values such as documents."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(batch_slice: pa.Array) -> pa.Array:
        return pa.array([func(value) for value in batch_slice.to_pylist()], arrow_type)

    return map_slices(apply, result_type, column)


def map_slices(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    column: Column,
    slice_rows: int = _SLICE_ROWS,
) -> Column:
    """Apply a function to slices of a column's Arrow batches."""
    ship_package(SparkSession.active())

    @F.arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), slice_rows):
                yield func(batch.slice(start, slice_rows))

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate it in filters or projections.
    return apply.asNondeterministic()(column)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _SLICE_ROWS):
            yield from batch.slice(start, _SLICE_ROWS).to_pylist()


def batch_by_size(
    items: Iterable[T], size_of: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Group consecutive items into batches, yielding each as soon as it reaches `target_size`."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_of(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they don't need it installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    package = __name__.partition(".")[0]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files(package), package):
            archive.writestr(name, source)
    folder = Folder(spark, create_app_scoped_folder(spark))
    folder.write_bytes(f"{folder.name}.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{folder.name}.zip")
    _contexts_with_package.add(spark.sparkContext)


def _iter_source_files(folder: Any, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
