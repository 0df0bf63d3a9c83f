"""Scratch storage in a folder shared by all executors."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tidelog.execution import is_local
from tidelog.storage.folders import Folder, OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_claims: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "scratch claims", default=None
)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder under `spark.checkpoint.dir` and return its path.

    It is removed when the enclosing `scratch_scope` exits, or at application exit if there is none.
    """
    scoped_folders = _claims.get()
    if scoped_folders is None:
        return create_app_scoped_folder(spark)
    path, owned_folder = _create_owned_folder(spark)
    scoped_folders.append(owned_folder)
    return path


def create_app_scoped_folder(spark: SparkSession) -> str:
    """Create a folder under `spark.checkpoint.dir` that is removed at application exit."""
    path, owned_folder = _create_owned_folder(spark)
    owned_folder.remove_at_exit()
    return path


def stage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize `df` as Parquet in scratch storage and read it back.

    This truncates the lineage, and the result survives executor loss. Later scans read only the
    columns they need instead of decoding the source again.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchFolders:
    """A group of scratch folders that are cleaned up together."""

    def __init__(self) -> None:
        self._claims: list[OwnedFolder] = []

    @contextmanager
    def collecting(self) -> Iterator[None]:
        """Track scratch folders created inside the block for later cleanup."""
        token = _claims.set(self._claims)
        try:
            yield
        finally:
            _claims.reset(token)

    def release(self) -> None:
        while self._claims:
            self._claims.pop().remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove scratch folders created inside the block on exit. Also usable as a decorator."""
    scratch = ScratchFolders()
    try:
        with scratch.collecting():
            yield
    finally:
        scratch.release()


def _create_owned_folder(spark: SparkSession) -> tuple[str, OwnedFolder]:
    folder = Folder(spark, f"{_get_shared_folder(spark)}/tidelog-{uuid4().hex}")
    owned_folder = OwnedFolder(folder)
    folder.create()
    return folder.path, owned_folder


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_mode_folder()


@cache
def _get_local_mode_folder() -> str:
    """Return a temp folder for local mode, where Spark runs in one process and any path works."""
    return tempfile.mkdtemp(prefix="tidelog-")
