"""Read and write directories of files in formats that Spark has no writer for.

Each task attempt writes to a unique file name and reports it. Spark commits those entries as a
Parquet manifest, and readers open only the files it lists. A lost executor or a speculative task
can therefore leave an orphaned file, but never a missing, partial or duplicate record.
"""

from collections.abc import Callable, Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidelog.llm.workers import iter_rows, ship_package
from tidelog.storage.folders import Folder

MANIFEST_NAME = "manifest"

_BUFFER_BYTES = 1 << 20


def write_files(
    df: DataFrame,
    path: str,
    suffix: str,
    write_fn: Callable[[Iterator[dict], BinaryIO], int],
) -> None:
    """Write each non-empty partition to one file in the directory `path`.

    `write_fn` returns the number of units written, such as records. The manifest stores each file's
    `part` (partition ID), `name` and `units`. Fails if the directory already has a manifest.
    """
    ship_package(df.sparkSession)
    folder = Folder(df.sparkSession, path)
    folder.create()
    location = folder.path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = iter_rows(batches)
        first_record = next(records, None)
        if first_record is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"{partition_id:06d}-{uuid4().hex}{suffix}"
        fs, file_path = _resolve_filesystem(f"{location}/{file_name}")
        with fs.open_output_stream(
            file_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            unit_count = write_fn(chain([first_record], records), stream)
        yield pa.record_batch(
            {"part": [partition_id], "name": [file_name], "units": [unit_count]}
        )

    manifest_df = df.mapInArrow(write_partition, "part long, name string, units long")
    manifest_df.write.parquet(f"{location}/{MANIFEST_NAME}")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return the `part`, full `path` and `units` of each file committed by `write_files`."""
    location = Folder(spark, path).path
    manifest_df = spark.read.parquet(f"{location}/{MANIFEST_NAME}")
    return manifest_df.select(
        "part", F.concat(F.lit(f"{location}/"), "name").alias("path"), "units"
    )


def read_files(
    files_df: DataFrame,
    schema: str,
    read_fn: Callable[[BinaryIO, dict], Iterator[dict]],
) -> DataFrame:
    """Stream the file at each `path`, using one task per file.

    `read_fn` receives the open file and its row in `files_df`, and yields batches as dicts keyed by
    column name.
    """
    ship_package(files_df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            fs, file_path = _resolve_filesystem(row["path"])
            with fs.open_input_stream(file_path, compression=None) as stream:
                for columns in read_fn(stream, row):
                    yield pa.record_batch(columns, schema=arrow_schema)

    return files_df.repartition(max(files_df.count(), 1)).mapInArrow(
        read_partition, schema
    )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped Hadoop-style location to an Arrow filesystem and path."""
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )
