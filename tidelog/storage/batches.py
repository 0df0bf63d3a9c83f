"""File storage partitioned by batch ID.

Writes are idempotent per batch ID: a batch retried after a failure skips the writes it already
committed. Each folder supports one writer at a time and any number of readers.
"""

import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from tidelog.storage.folders import Folder, OwnedFolder
from tidelog.storage.outputs import create_empty_df

BATCH_COLUMN = "batch"

# Retention period for files superseded by a later batch. Concurrent readers must finish within
# this time.
REPLACED_RETENTION_SETTING = "spark.tidelog.keepReplacedSeconds"
_DEFAULT_REPLACED_RETENTION_SECONDS = "900"

logger = logging.getLogger(__name__)


class BatchFolders:
    """Manages the `batch=0`, `batch=1`, ... subfolders of a root folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Folder(spark, path)
        self._made: dict[int, OwnedFolder] = {}
        self._obsolete_since: dict[int, float] = {}
        self._sizes: dict[int, int] = {}

    def path(self, batch: int) -> str:
        return f"{self.root.path}/{BATCH_COLUMN}={batch}"

    def folder(self, batch: int) -> Folder:
        return Folder(self.root.spark, self.path(batch))

    def has(self, batch: int) -> bool:
        return self.folder(batch).exists()

    def size(self, batch: int) -> int:
        """Return the size of a committed batch in bytes."""
        if batch not in self._sizes:
            self._sizes[batch] = self.folder(batch).size()
        return self._sizes[batch]

    def numbers(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        batches = (
            int(name.partition("=")[2]) for name in self.root.names(f"{BATCH_COLUMN}=")
        )
        return sorted(batch for batch in batches if before is None or batch < before)

    def last(self, before: int | None = None) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max(self.numbers(before), default=-1)

    def write_once(self, batch: int, write_fn: Callable[[Folder], None]) -> None:
        """Call `write_fn` to populate the batch's folder, unless it is already committed."""
        folder = self.folder(batch)
        if folder.exists():
            return
        owned_folder = OwnedFolder(folder)
        with folder.draft() as staging:
            write_fn(staging)
        self._made[batch] = owned_folder

    def mark(self, batch: int) -> None:
        """Create an empty marker folder for the batch and retire earlier markers."""
        self.write_once(batch, Folder.create)
        self.retire(lambda other_batch: other_batch < batch)

    def retire(self, is_obsolete: Callable[[int], bool]) -> None:
        """Delete obsolete batches written by this instance once their retention period has passed.

        Obsolete batches from earlier runs are logged once but not deleted.
        """
        retention_secs = float(
            self.root.spark.conf.get(
                REPLACED_RETENTION_SETTING, _DEFAULT_REPLACED_RETENTION_SECONDS
            )
        )
        now = time.monotonic()
        for batch in filter(is_obsolete, self.numbers()):
            if batch not in self._made and batch not in self._obsolete_since:
                logger.info("no longer needed: %s", self.path(batch))
            if (
                now - self._obsolete_since.setdefault(batch, now) >= retention_secs
                and batch in self._made
            ):
                self._made.pop(batch).remove()
                self._obsolete_since.pop(batch)
                self._sizes.pop(batch, None)


class BatchLog:
    """An append-only log. Reads include each row's batch ID in the `batch` column."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.folders = BatchFolders(spark, path)
        self.schema = StructType.fromDDL(schema)
        self._format = file_format

    def append(self, df: DataFrame, batch: int) -> None:
        writer = df.select(self.schema.names).write.format(self._format)
        self.folders.write_once(batch, lambda folder: writer.save(folder.path))

    def last_batch(self) -> int:
        """Return the latest batch ID, or -1 if there is none."""
        return self.folders.last()

    def read(self, batches: Sequence[int] | None = None, **options: str) -> DataFrame:
        """Read the given batches, or all batches by default."""
        selected = self.folders.numbers() if batches is None else batches
        schema = StructType([*self.schema, StructField(BATCH_COLUMN, LongType())])
        if not selected:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.options(basePath=self.folders.root.path, **options)
        return reader.load(
            [self.folders.path(batch) for batch in selected], self._format, schema
        )

    def follow(self, spark: SparkSession) -> DataFrame:
        """Read the log as a stream in the given session, without the `batch` column."""
        path = self.folders.root.path
        return spark.readStream.load(
            path, self._format, self.schema, recursiveFileLookup=True
        )
