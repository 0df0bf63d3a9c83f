"""Folder operations on any Hadoop-compatible file system available to the Spark session."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A path wrapper with file operations that Spark's readers and writers don't provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path, self._files = _resolve_hadoop_path(spark, path)
        self.path: str = self._files.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Folder":
        return self / ".."

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files in this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self, prefix: str) -> list[str]:
        """Return entry names starting with `prefix`, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return [name for name in entry_names if name.startswith(prefix)]

    def move_to(self, target: "Folder") -> None:
        """Rename this folder to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        target.parent.create()
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def hidden_sibling(self, purpose: str) -> "Folder":
        """Return a unique path under the sibling `_<purpose>`, which readers of the parent skip."""
        return self.parent / f"_{purpose}/{self.name.replace('=', '-')}-{uuid4().hex}"

    @contextmanager
    def draft(self) -> Iterator["Folder"]:
        """Yield a hidden staging folder and rename it to this path if the block succeeds."""
        staging = self.hidden_sibling("drafts")
        yield staging
        staging.move_to(self)

    @contextmanager
    def replacement(self) -> Iterator["Folder"]:
        """Like `draft`, but replace this folder if it already exists."""
        staging = self.hidden_sibling("drafts")
        yield staging
        self.replace_with(staging)

    def replace_with(self, source: "Folder") -> None:
        """Move `source` to this path, backing up any existing folder under the sibling `_replaced`.

        The backup is restored if the move fails.
        """
        if not self.exists():
            source.move_to(self)
            return
        backup = self.hidden_sibling("replaced")
        self.move_to(backup)
        try:
            source.move_to(self)
        except BaseException:
            backup.move_to(self)
            raise

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file in this folder."""
        stream = self._files.create((self / name)._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file in this folder."""
        stream = self._files.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class OwnedFolder:
    """Takes ownership of a path that doesn't exist yet. Only owned folders can be deleted."""

    def __init__(self, folder: Folder):
        if folder.exists():
            raise FileExistsError(folder.path)
        self._spark = folder.spark
        self._location = folder.path

    def remove(self) -> None:
        path, fs = _resolve_hadoop_path(self._spark, self._location)
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        path, fs = _resolve_hadoop_path(self._spark, self._location)
        fs.deleteOnExit(path)


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `Path` and `FileSystem` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())
